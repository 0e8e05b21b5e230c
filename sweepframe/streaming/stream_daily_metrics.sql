SELECT run_id, scored_at::DATE AS scored_day, count(*) AS n, avg(loss) AS loss, avg(metric) AS metric
FROM {{logged_scores}} AS scores
WHERE scores.loss IS NOT NULL
GROUP BY ALL
