WITH RECURSIVE lines AS {{current_lines}},
walk AS (
    SELECT run_id, patience, min_delta, min_epochs_before_early_stop AS guard, 0 AS judged, 0 AS kept,
           'Infinity'::DOUBLE AS best, false AS should_stop
    FROM run_starts
    WHERE run_id IN (SELECT run_id FROM epoch_logs)
    UNION ALL
    SELECT run_id, patience, min_delta, guard, epoch, if(improved, epoch, kept), if(improved, val_loss, best),
           epoch - greatest(if(improved, epoch, kept), guard) >= patience
    FROM (
        SELECT walk.*, epoch, val_loss, isfinite(val_loss) AND val_loss < best - min_delta AS improved
        FROM walk
        JOIN lines ON lines.run_id = walk.run_id AND epoch = judged + 1
        WHERE NOT should_stop
    )
)
SELECT run_id, judged AS epochs_judged, should_stop, nullif(kept, 0) AS checkpoint_epoch,
       if(kept > 0, best, NULL) AS checkpoint_loss
FROM walk
QUALIFY judged = max(judged) OVER (PARTITION BY run_id)
