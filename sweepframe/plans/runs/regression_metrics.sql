SELECT run_id, split, count(loss) AS n, count(*) - count(loss) AS skipped, avg(loss) AS mse, avg(metric) AS mae
FROM {{logged_scores}}
WHERE problem_name = 'regression'
GROUP BY ALL
