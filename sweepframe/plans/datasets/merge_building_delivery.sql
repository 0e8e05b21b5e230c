WITH offered AS (
    SELECT 'stored' AS origin, * FROM {{building_values}}
    UNION ALL
    SELECT 'delivery', * FROM {{stream_attach_targets}}
)
SELECT first(origin ORDER BY origin DESC, row_id) AS origin,
       first(row_id ORDER BY origin DESC, row_id) AS row_id,
       * EXCLUDE (origin, row_id)
FROM offered
GROUP BY ALL
