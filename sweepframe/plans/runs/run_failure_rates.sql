WITH runs AS (
    SELECT *, len(train_loss_history) AS ran,
           len([v FOR v IN train_loss_history || val_loss_history IF NOT isfinite(v)]) > 0 AS blew_up,
           len([v FOR v IN train_loss_history IF v < train_loss_history[1] - min_delta]) = 0 AS flat
    FROM run_records
)
SELECT problem_name, optimizer, learning_rate, count(*) AS num_runs, count(*) FILTER (blew_up) AS diverged,
       count(*) FILTER (NOT blew_up AND flat AND ran >= 2) AS stuck, count(*) FILTER (ran < epochs) AS stopped_early,
       sum(ran)::BIGINT AS total_epochs, sum(if(blew_up OR (flat AND ran >= 2), ran, 0))::BIGINT AS wasted_epochs
FROM runs
GROUP BY ALL
