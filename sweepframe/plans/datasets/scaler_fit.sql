WITH features AS (
    SELECT if(dataset = 'buildings', 'regression', 'classification') AS problem_name, column_name AS feature
    FROM {{value_columns}}
    WHERE column_name NOT IN ('class_label', 'heating_load', 'cooling_load')
)
SELECT problem_name, feature, count(x) AS n, avg(x) AS mean, if(min(x) = max(x), 1e-8, stddev_pop(x)) AS std
FROM features
LEFT JOIN {{usable_values}} USING (problem_name, feature)
GROUP BY ALL
