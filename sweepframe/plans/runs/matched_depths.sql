SELECT sweep_id, problem_name, optimizer, learning_rate, batch, run_a AS a1_run_id, run_b AS a2_run_id,
       names[1] AS faster, names[2] AS lower_train_loss, names[3] AS lower_val_loss
FROM (SELECT *, [CASE w WHEN 'a' THEN 'A1' WHEN 'b' THEN 'A2' ELSE w END FOR w IN winners] AS names FROM {{run_duels}})
WHERE factor = 'architecture'
