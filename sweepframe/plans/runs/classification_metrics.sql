SELECT run_id, split, count(loss) AS n, count(*) - count(loss) AS skipped, avg(loss) AS bce, avg(metric) AS accuracy
FROM {{logged_scores}}
WHERE problem_name = 'classification'
GROUP BY ALL
