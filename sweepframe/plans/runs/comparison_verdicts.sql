WITH compared AS (
    SELECT *, if(comparison = 4, 'architecture', 'learning_rate') AS factor,
           if(comparison = 4, ['A1', 'A2'], ['0.1', '0.001'])[position] AS level
    FROM {{comparison_report}}
    WHERE comparison IN (4, 5)
)
SELECT file_id, comparison, factor, coalesce(max(level) FILTER (is_fastest), 'tie') AS faster,
       coalesce(max(level) FILTER (lowest_train), 'tie') AS lower_train_loss,
       coalesce(max(level) FILTER (lowest_val), 'tie') AS lower_val_loss
FROM compared
GROUP BY ALL
