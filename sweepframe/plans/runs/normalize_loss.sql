SELECT run_id, sweep_id, problem_name, best_val_loss, normalized_loss
FROM {{recorded_runs}}
