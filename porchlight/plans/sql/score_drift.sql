WITH scores AS (
    SELECT model_version, scored_at::DATE AS score_date, predicted_conversion_probability AS p
    FROM {{usable_scores}}
),
pooled AS (
    SELECT d.model_version, d.score_date, p, s.score_date = d.score_date AS own
    FROM (SELECT DISTINCT model_version, score_date FROM scores) d JOIN scores s
      ON s.model_version = d.model_version AND d.score_date - s.score_date BETWEEN 0 AND 7
)
SELECT model_version, score_date, count(*) FILTER (own) AS scores, avg(p) FILTER (own) AS mean_score,
       avg((p >= 0.7)::INT) FILTER (own) AS high_share, count(*) FILTER (NOT own) AS baseline_scores,
       max(abs(own_share - baseline_share)) AS distance
FROM (
    SELECT *, sum(own::INT) OVER (day ORDER BY p) / sum(own::INT) OVER day AS own_share,
           sum(1 - own::INT) OVER (day ORDER BY p) / nullif(sum(1 - own::INT) OVER day, 0)
               AS baseline_share
    FROM pooled WINDOW day AS (PARTITION BY model_version, score_date)
)
GROUP BY ALL
