WITH scored AS (
    SELECT DISTINCT prediction_id, run_id, split, y_true, y_pred
    FROM prediction_logs JOIN run_records USING (run_id)
    WHERE problem_name = 'classification' AND y_true IN (0, 1) AND isfinite(y_pred)
), candidates AS (
    SELECT DISTINCT run_id, unnest([y_pred, 0.5]) AS threshold FROM scored WHERE split = 'val'
)
SELECT run_id, threshold, count(*) FILTER (split = 'val') AS val_rows,
       count(*) FILTER (split = 'val' AND (y_pred >= threshold) = (y_true = 1)) / val_rows AS val_accuracy,
       count(*) FILTER (split = 'test') AS test_rows,
       avg(((y_pred >= threshold) = (y_true = 1))::INT) FILTER (split = 'test') AS test_accuracy,
       avg(((y_pred >= 0.5) = (y_true = 1))::INT) FILTER (split = 'test') AS default_test_accuracy
FROM candidates JOIN scored USING (run_id)
GROUP BY run_id, threshold
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY val_accuracy DESC, threshold != 0.5, threshold) = 1
