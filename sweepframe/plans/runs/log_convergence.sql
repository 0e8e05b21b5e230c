WITH lines AS {{current_lines}},
trained AS (
    SELECT *, arg_max(train_loss, epoch) OVER (PARTITION BY run_id) AS final FROM lines WHERE train_loss IS NOT NULL
), tails AS (
    SELECT *, bool_and(isfinite(train_loss) AND abs(train_loss - final) <= greatest(1e-4, 1e-2 * abs(final)))
                  OVER (PARTITION BY run_id ORDER BY epoch DESC) AS settled
    FROM trained
), converged AS (
    SELECT run_id, coalesce(min(epoch) FILTER (settled), max(epoch)) AS convergence_epoch FROM tails GROUP BY run_id
)
SELECT run_id, count(epoch)::INT AS logged_epochs, max(epoch) AS last_epoch,
       first(epoch ORDER BY val_loss, epoch) FILTER (isfinite(val_loss)) AS best_epoch,
       min(val_loss) FILTER (isfinite(val_loss)) AS best_val_loss, max(convergence_epoch) AS convergence_epoch
FROM run_starts
LEFT JOIN lines USING (run_id)
LEFT JOIN converged USING (run_id)
GROUP BY run_id
