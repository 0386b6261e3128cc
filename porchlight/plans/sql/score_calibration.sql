SELECT model_version, least(floor(p * 10), 9)::INT AS band, count(*) AS cases,
       sum(hit)::BIGINT AS conversions, avg(p) AS mean_predicted, avg(hit) AS observed_rate,
       avg((p - hit) * (p - hit)) AS brier
FROM {{score_cases}}
GROUP BY ALL
