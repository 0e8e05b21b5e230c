SELECT run_id, max(epoch)::INT AS last_epoch, (count(*) - count(log_id))::INT AS lost_epochs,
       (count(*) FILTER (relogged))::INT AS relogged_epochs, list(train_loss ORDER BY epoch) AS train_loss_history,
       list(val_loss ORDER BY epoch) AS val_loss_history, list(val_metric ORDER BY epoch) AS val_metric_history
FROM (SELECT run_id, unnest(generate_series(1, max(epoch))) AS epoch FROM epoch_logs GROUP BY run_id)
LEFT JOIN {{current_lines}} USING (run_id, epoch)
GROUP BY run_id
