WITH scored AS (
    SELECT network_id, label AS y, p, least(greatest(p, 1e-12), 1 - 1e-12) AS q FROM {{network_outputs}} WHERE usable
)
SELECT network_id, problem_name, count(p) AS n,
       avg(if(problem_name = 'regression', pow(y - p, 2), -(y * ln(q) + (1 - y) * ln(1 - q)))) AS loss,
       avg(if(problem_name = 'regression', abs(y - p), ((p >= 0.5) = (y = 1))::DOUBLE)) AS metric
FROM networks
LEFT JOIN scored USING (network_id)
GROUP BY network_id, problem_name
