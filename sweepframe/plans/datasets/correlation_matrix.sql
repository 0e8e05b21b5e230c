WITH names AS (
    SELECT list(column_name) AS listed FROM {{value_columns}} WHERE dataset = 'buildings'
), pairs AS (
    SELECT column_a, unnest(listed) AS column_b FROM (SELECT listed, unnest(listed) AS column_a FROM names)
), cells AS (
    SELECT * FROM buildings UNPIVOT (x FOR column_name IN (COLUMNS(* EXCLUDE row_id))) WHERE isfinite(x)
), paired AS (
    SELECT a.column_name AS column_a, b.column_name AS column_b, a.x, b.x AS y
    FROM cells AS a
    JOIN cells AS b USING (row_id)
)
SELECT column_a, column_b, count(x) AS n, if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS r
FROM pairs
LEFT JOIN paired USING (column_a, column_b)
GROUP BY ALL
