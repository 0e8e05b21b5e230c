SELECT sweep_id, problem_name, factor, group_name,
       list_position(if(factor = 'optimizer', ['sgd', 'momentum', 'adabelief'], ['A1', 'A2']), group_name) AS position,
       count(*) AS num_runs, avg(convergence_epoch) AS avg_convergence_epoch, avg(best_val_loss) AS avg_best_val_loss
FROM {{run_levels}}
WHERE position IS NOT NULL
GROUP BY ALL
