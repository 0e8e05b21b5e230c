SELECT optimizer, count(*) AS num_runs, avg(convergence_epoch) AS avg_convergence_epoch,
       avg(normalized_loss) AS avg_normalized_best_val_loss
FROM {{filed_runs}}
WHERE file_id IN (SELECT min(file_id) FROM result_files GROUP BY sweep_id, body)
GROUP BY optimizer
