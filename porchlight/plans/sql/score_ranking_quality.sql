-- The area under the curve follows from the rank sum of the converted cases.
SELECT model_version, count(*) AS cases, sum(hit)::BIGINT AS conversions,
       (sum(hit * mid_rank) - conversions * (conversions + 1) / 2)
           / nullif(conversions * (cases - conversions), 0) AS auc,
       avg(hit) FILTER (p >= 0.7) AS high_precision,
       avg((p >= 0.7)::INT) FILTER (hit = 1) AS high_recall
FROM (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
    FROM {{score_cases}}
    WINDOW by_score AS (PARTITION BY model_version ORDER BY p)
)
GROUP BY model_version
