WITH walked AS (
    SELECT *, list_reduce(
        [{'epoch': e::INT, 'loss': v} FOR v, e IN val_loss_history],
        lambda best, next: if(isfinite(next.loss) AND next.loss < best.loss - min_delta, next, best),
        {'epoch': NULL::INT, 'loss': 'Infinity'::DOUBLE}
    ) AS kept
    FROM {{recorded_runs}}
)
SELECT run_id, sweep_id, problem_name, architecture, optimizer, learning_rate, batch, epochs, early_stopping, patience,
       min_delta, min_epochs_before_early_stop, epochs_ran, epochs_ran < epochs AS stopped_early,
       if(early_stopping, kept.epoch, best_epoch) AS best_epoch,
       if(early_stopping, nullif(kept.loss, 'Infinity'), best_val_loss) AS best_val_loss,
       test_loss, test_metric, train_loss_history, val_loss_history, val_metric_history,
       preprocessing_enabled, scale_features
FROM walked
