SELECT problem_name, factor, level_a, level_b, criterion, count(*) AS pairs, count(*) FILTER (winner = 'a') AS wins_a,
       count(*) FILTER (winner = 'b') AS wins_b, count(*) FILTER (winner = 'tie') AS ties
FROM (
    SELECT *, unnest(['convergence_epoch', 'final_train_loss', 'final_val_loss']) AS criterion,
           unnest(winners) AS winner
    FROM {{run_duels}}
)
GROUP BY ALL
