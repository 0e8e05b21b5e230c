SELECT factor, group_name, count(*) AS num_runs, avg(convergence_epoch) AS avg_convergence_epoch,
       avg(normalized_loss) AS avg_normalized_best_val_loss
FROM {{run_levels}}
GROUP BY ALL
