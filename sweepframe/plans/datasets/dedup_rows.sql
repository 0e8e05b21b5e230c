SELECT *, count(*) OVER (PARTITION BY f1, f2, f3, f4, class_label) AS copies
FROM {{scan_values}}
QUALIFY row_number() OVER (PARTITION BY f1, f2, f3, f4, class_label ORDER BY row_id) = 1
