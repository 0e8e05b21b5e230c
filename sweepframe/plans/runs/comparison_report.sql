WITH wanted(comparison, position, levels, problem_name, architecture, optimizer, learning_rate, batch) AS (VALUES
    (1, 1, 3, 'classification', 'A1', 'sgd', 1e-1, 16),
    (1, 2, 3, 'classification', 'A1', 'momentum', 1e-1, 16),
    (1, 3, 3, 'classification', 'A1', 'adabelief', 1e-1, 16),
    (2, 1, 3, 'classification', 'A2', 'sgd', 1e-1, 64),
    (2, 2, 3, 'classification', 'A2', 'momentum', 1e-1, 64),
    (2, 3, 3, 'classification', 'A2', 'adabelief', 1e-1, 64),
    (3, 1, 3, 'regression', 'A2', 'sgd', 1e-3, 64),
    (3, 2, 3, 'regression', 'A2', 'momentum', 1e-3, 64),
    (3, 3, 3, 'regression', 'A2', 'adabelief', 1e-3, 64),
    (4, 1, 2, 'classification', 'A1', 'sgd', 1e-1, 16),
    (4, 2, 2, 'classification', 'A2', 'sgd', 1e-1, 16),
    (5, 1, 2, 'classification', 'A1', 'sgd', 1e-1, 16),
    (5, 2, 2, 'classification', 'A1', 'sgd', 1e-3, 16)
), compared AS (
    SELECT file_id, comparison, position, epochs_ran, convergence_epoch, final_train_loss, final_val_loss
    FROM {{filed_runs}}
    JOIN wanted USING (problem_name, architecture, optimizer, learning_rate, batch)
    WINDOW lineup AS (PARTITION BY file_id, comparison)
    QUALIFY count(*) OVER lineup = levels AND count(DISTINCT position) OVER lineup = levels
)
SELECT own.*, bool_and(own.convergence_epoch < other.convergence_epoch) AS is_fastest,
       bool_and(own.final_train_loss < other.final_train_loss AND NOT isnan(other.final_train_loss)) AS lowest_train,
       bool_and(own.final_val_loss < other.final_val_loss AND NOT isnan(other.final_val_loss)) AS lowest_val
FROM compared AS own
JOIN compared AS other USING (file_id, comparison)
WHERE own.position <> other.position
GROUP BY ALL
