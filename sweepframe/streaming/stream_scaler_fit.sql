WITH cells AS (
    SELECT scanner_id, unnest(['f1', 'f2', 'f3', 'f4']) AS feature,
           unnest([if(isfinite(v), v, NULL) FOR v IN [f1, f2, f3, f4]]) AS x
    FROM banknote_scans
)
SELECT scanner_id, feature, count(x) AS n, count(*) - count(x) AS not_finite, avg(x) AS mean,
       if(min(x) = max(x), 1e-8, stddev_pop(x)) AS std
FROM cells
GROUP BY ALL
