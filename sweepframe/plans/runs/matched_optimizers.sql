SELECT run_id, sweep_id, problem_name, architecture, optimizer, learning_rate, batch,
       list_position(['sgd', 'momentum', 'adabelief'], optimizer) AS position,
       epochs_ran, final_train_loss, final_val_loss, convergence_epoch
FROM {{unrepeated_runs}}
WHERE position IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY sweep_id, problem_name, architecture, learning_rate, batch) = 3
