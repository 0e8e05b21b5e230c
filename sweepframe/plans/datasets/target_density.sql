WITH loads AS (
    SELECT heating_load AS v, min(v) OVER () AS lo, max(v) OVER () AS hi,
           stddev_samp(v) OVER () * pow(count(*) OVER (), -0.2) AS b
    FROM buildings
    WHERE isfinite(heating_load)
), kernels AS (
    SELECT *, lo + point * (hi - lo) / 199 AS x
    FROM (SELECT *, unnest(range(200))::INT AS point FROM loads WHERE lo < hi)
)
SELECT point, x, avg(exp(-pow((x - v) / b, 2) / 2) / (b * sqrt(2 * pi()))) AS density
FROM kernels
GROUP BY ALL
