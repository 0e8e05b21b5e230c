-- The recorded runs whose grid point occurs once in their sweep.
SELECT *
FROM {{recorded_runs}}
QUALIFY count(*) OVER (PARTITION BY sweep_id, problem_name, architecture, optimizer, learning_rate, batch) = 1
