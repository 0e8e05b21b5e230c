WITH RECURSIVE runs AS (
    SELECT * FROM {{recorded_runs}} WHERE NOT early_stopping AND best_val_loss IS NOT NULL
), epochs AS (
    SELECT run_id, generate_subscripts(val_loss_history, 1)::INT AS e, unnest(val_loss_history) AS v FROM runs
), walk AS (
    SELECT *, unnest([0, 20]) AS guard, 0 AS epoch, 0 AS kept, 'Infinity'::DOUBLE AS best
    FROM (SELECT *, unnest([0, 1e-4, 1e-3]) AS min_delta FROM (SELECT run_id, unnest([3, 5, 10]) AS patience FROM runs))
    UNION ALL
    SELECT run_id, patience, min_delta, guard, e, if(improved, e, kept), if(improved, v, best)
    FROM (
        SELECT walk.*, e, v, isfinite(v) AND v < best - min_delta AS improved
        FROM walk
        JOIN epochs ON epochs.run_id = walk.run_id AND e = epoch + 1
        WHERE epoch - greatest(kept, guard) < patience
    )
), stops AS (
    SELECT run_id, patience, min_delta, guard, max(epoch) AS stop_epoch, min(best) FILTER (kept > 0) AS kept_loss
    FROM walk
    GROUP BY ALL
)
SELECT problem_name, stops.patience, stops.min_delta, guard, count(*) AS num_runs,
       count(*) FILTER (stop_epoch < epochs_ran) AS runs_cut, sum(epochs_ran - stop_epoch)::BIGINT AS epochs_saved,
       avg(kept_loss - best_val_loss) AS avg_loss_given_up
FROM stops
JOIN runs USING (run_id)
GROUP BY ALL
