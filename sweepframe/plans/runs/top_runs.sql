SELECT sweep_id, problem_name,
       (row_number() OVER (PARTITION BY sweep_id, problem_name ORDER BY best_val_loss, run_id))::INT AS place,
       run_id, architecture, optimizer, learning_rate, batch, best_val_loss, test_metric
FROM {{recorded_runs}}
WHERE best_val_loss IS NOT NULL
QUALIFY place <= 3
