-- One row per value column of every distinct row of both sample tables.
SELECT 'banknote_scans' AS dataset, column_name, x
FROM (SELECT DISTINCT f1, f2, f3, f4, class_label::DOUBLE AS class_label FROM {{scan_values}})
UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'buildings', column_name, x
FROM (SELECT DISTINCT * EXCLUDE row_id FROM {{building_values}})
UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))
