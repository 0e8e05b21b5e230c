-- Recorded and filed runs with what their histories say. Losses are normalised within a sweep or a file.
WITH runs AS (
    SELECT 'run_records' AS source, sweep_id AS scope_id, * FROM run_records
    UNION ALL BY NAME
    SELECT 'result_files' AS source, file_id AS scope_id, * FROM {{result_records}}
), ends AS (
    SELECT *, len(train_loss_history)::INT AS epochs_ran, train_loss_history[-1] AS final_train_loss,
           val_loss_history[-1] AS final_val_loss,
           list_min([v FOR v IN val_loss_history IF isfinite(v)]) AS best_val_loss,
           if(isfinite(final_train_loss), greatest(1e-4, 1e-2 * abs(final_train_loss)), NULL) AS band
    FROM runs
), ranged AS (
    SELECT *, min(best_val_loss) OVER peers AS lo, max(best_val_loss) OVER peers AS hi,
           [if(isfinite(v) AND abs(v - final_train_loss) <= band, 0, e) FOR v, e IN train_loss_history] AS strays
    FROM ends
    WINDOW peers AS (PARTITION BY source, scope_id, problem_name)
)
SELECT *, if(best_val_loss IS NULL, NULL, list_position(val_loss_history, best_val_loss))::INT AS best_epoch,
       least(epochs_ran, 1 + list_max(strays))::INT AS convergence_epoch,
       (best_val_loss - lo) / if(hi = lo, 1, hi - lo) AS normalized_loss
FROM ranged
