SELECT model_version, p AS predicted_conversion_probability, count(*) AS cases,
       sum(hit)::BIGINT AS conversions
FROM {{score_cases}}
GROUP BY ALL
