WITH sizes AS (
    SELECT 'banknote_scans' AS dataset, count(*) AS rows_before, 5 AS column_count FROM banknote_scans
    UNION ALL
    SELECT 'buildings', count(*), 10 FROM buildings
)
SELECT dataset, rows_before, count(column_name) // column_count AS rows_after,
       rows_before - rows_after AS rows_removed, column_count
FROM sizes
LEFT JOIN {{distinct_cells}} USING (dataset)
GROUP BY dataset, rows_before, column_count
