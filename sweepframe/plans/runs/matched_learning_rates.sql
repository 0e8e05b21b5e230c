SELECT sweep_id, problem_name, architecture, optimizer, batch, run_a AS high_run_id, run_b AS low_run_id,
       names[1] AS faster, names[2] AS lower_train_loss, names[3] AS lower_val_loss
FROM (
    SELECT *, [CASE w WHEN 'a' THEN 'high' WHEN 'b' THEN 'low' ELSE w END FOR w IN winners] AS names FROM {{run_duels}}
)
WHERE factor = 'learning_rate'
