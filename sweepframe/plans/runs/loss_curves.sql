SELECT run_id, generate_subscripts(train_loss_history, 1)::INT AS epoch, unnest(train_loss_history) AS train_loss,
       unnest(val_loss_history) AS val_loss, len(train_loss_history)::INT AS end_epoch
FROM run_records
WHERE problem_name = 'classification'
