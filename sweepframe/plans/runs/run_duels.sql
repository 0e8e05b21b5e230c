-- Two runs that differ only in one factor, with the winner (a, b or tie) on each of the three criteria.
WITH contests(factor, level_a, level_b) AS (VALUES
    ('optimizer', 'sgd', 'momentum'), ('optimizer', 'sgd', 'adabelief'), ('optimizer', 'momentum', 'adabelief'),
    ('architecture', 'A1', 'A2'), ('learning_rate', '0.1', '0.001'), ('batch', '16', '64')
), sides AS (
    SELECT *, [convergence_epoch, final_train_loss, final_val_loss] AS scores,
           unnest(['optimizer', 'architecture', 'learning_rate', 'batch']) AS factor,
           unnest([optimizer, architecture, learning_rate::VARCHAR, batch::VARCHAR]) AS level,
           unnest([(NULL, architecture, learning_rate, batch), (optimizer, NULL, learning_rate, batch),
                   (optimizer, architecture, NULL, batch), (optimizer, architecture, learning_rate, NULL)]) AS others
    FROM {{unrepeated_runs}}
)
SELECT a.sweep_id, a.problem_name, a.architecture, a.optimizer, a.learning_rate, a.batch, contests.*,
       a.run_id AS run_a, b.run_id AS run_b,
       [CASE WHEN isnan(x) OR isnan(b.scores[k]) OR x = b.scores[k] THEN 'tie' WHEN x < b.scores[k] THEN 'a'
             ELSE 'b' END FOR x, k IN a.scores] AS winners
FROM contests
JOIN sides AS a ON a.factor = contests.factor AND a.level = level_a
JOIN sides AS b ON b.factor = contests.factor AND b.level = level_b AND b.sweep_id = a.sweep_id
    AND b.problem_name = a.problem_name AND b.others IS NOT DISTINCT FROM a.others
