-- The fastest and the best level of each factor in each sweep.
WITH levels AS (
    SELECT sweep_id, factor, group_name, min(run_id) AS met, avg(convergence_epoch) AS epoch,
           avg(normalized_loss) AS loss
    FROM {{run_levels}}
    GROUP BY ALL
), contenders AS (
    SELECT *, epoch - min(epoch) OVER contest <= 1e-9 AS fast, loss - min(loss) OVER contest <= 1e-9 AS good
    FROM levels
    WINDOW contest AS (PARTITION BY sweep_id, factor)
)
SELECT sweep_id, factor,
       arg_min(group_name, met) FILTER (fast) AS fastest, arg_min(epoch, met) FILTER (fast) AS fastest_avg_epoch,
       arg_min(group_name, met) FILTER (good) AS best, arg_min(loss, met) FILTER (good) AS best_avg_loss
FROM contenders
GROUP BY ALL
