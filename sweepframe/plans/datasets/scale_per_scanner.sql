WITH cells AS (
    SELECT row_id, scanner_id, unnest([1, 2, 3, 4]) AS place, unnest([f1, f2, f3, f4]) AS x
    FROM banknote_scans
    WHERE isfinite(f1) AND isfinite(f2) AND isfinite(f3) AND isfinite(f4)
), scaled AS (
    SELECT *, if(min(x) OVER own = max(x) OVER own, 0, (x - avg(x) OVER own) / stddev_pop(x) OVER own) AS z
    FROM cells
    WINDOW own AS (PARTITION BY scanner_id, place)
)
SELECT row_id, scanner_id, max(z) FILTER (place = 1) AS z1, max(z) FILTER (place = 2) AS z2,
       max(z) FILTER (place = 3) AS z3, max(z) FILTER (place = 4) AS z4
FROM scaled
GROUP BY ALL
