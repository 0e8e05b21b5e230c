-- One row per record of every intact result file.
WITH files AS (
    SELECT file_id, sweep_id, written_at,
           from_json(body, '[{"problem_name": "VARCHAR", "architecture": "VARCHAR", "optimizer": "VARCHAR",
               "learning_rate": "DOUBLE", "batch": "INTEGER", "test_metric": "DOUBLE",
               "train_loss_history": "DOUBLE[]", "val_loss_history": "DOUBLE[]"}]') AS records
    FROM (SELECT * REPLACE (if(json_valid(body), body, NULL) AS body) FROM result_files)
)
SELECT *
FROM (
    SELECT * EXCLUDE records, generate_subscripts(records, 1)::INT AS record_no, unnest(records, max_depth := 2)
    FROM files
)
QUALIFY bool_and(
    problem_name IS NOT NULL AND architecture IS NOT NULL AND optimizer IS NOT NULL AND learning_rate IS NOT NULL
    AND batch IS NOT NULL AND coalesce(len(train_loss_history) > 0 AND len(val_loss_history) > 0, false)
) OVER (PARTITION BY file_id)
