WITH counts AS (
    SELECT dataset, column_name, position, if(column_name = 'class_label', 'int', 'double') AS data_type,
           count(x) AS non_null, count(cells.dataset) - count(x) AS missing
    FROM {{value_columns}}
    LEFT JOIN {{distinct_cells}} AS cells USING (dataset, column_name)
    GROUP BY ALL
)
SELECT *, (sum(missing) OVER (PARTITION BY dataset))::BIGINT AS total_missing
FROM counts
