-- The latest log line of each run and epoch.
SELECT *, count(DISTINCT log_id) OVER (PARTITION BY run_id, epoch) > 1 AS relogged
FROM epoch_logs
QUALIFY row_number() OVER (PARTITION BY run_id, epoch ORDER BY log_id DESC) = 1
