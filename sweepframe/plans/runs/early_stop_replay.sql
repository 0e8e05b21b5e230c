WITH RECURSIVE epochs AS (
    SELECT run_id, patience, min_delta, min_epochs_before_early_stop AS guard,
           generate_subscripts(val_loss_history, 1)::INT AS e, unnest(train_loss_history) AS t,
           unnest(val_loss_history) AS v
    FROM run_records
), walk AS (
    SELECT run_id, 0 AS epoch, 0 AS kept, 'Infinity'::DOUBLE AS best_v, 'Infinity'::DOUBLE AS best_t, 0 AS overfit,
           false AS triggered
    FROM run_records
    UNION ALL
    SELECT run_id, e, if(val_up, e, kept), if(val_up, v, best_v), if(train_up, t, best_t),
           if(e > guard AND train_up AND NOT val_up, overfit + 1, 0),
           e - greatest(if(val_up, e, kept), guard) >= patience
    FROM (
        SELECT walk.*, epochs.* EXCLUDE run_id, isfinite(v) AND v < best_v - min_delta AS val_up,
               isfinite(t) AND t < best_t - min_delta AS train_up
        FROM walk
        JOIN epochs ON epochs.run_id = walk.run_id AND e = epoch + 1
        WHERE NOT triggered
    )
)
SELECT run_id, triggered, epoch AS stop_epoch, nullif(kept, 0) AS checkpoint_epoch,
       if(kept > 0, best_v, NULL) AS checkpoint_loss, overfit AS overfit_epochs
FROM walk
QUALIFY epoch = max(epoch) OVER (PARTITION BY run_id)
