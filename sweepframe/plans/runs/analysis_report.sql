WITH scoped AS (
    SELECT *, unnest([problem_name, 'combined']) AS scope, unnest([best_val_loss, normalized_loss]) AS loss
    FROM {{filed_runs}}
), summaries AS (
    SELECT file_id, scope, factor, group_name, count(*) AS num_runs, avg(convergence_epoch) AS avg_convergence_epoch,
           avg(loss) AS avg_loss, min(record_no) AS met
    FROM (
        SELECT *, unnest(['optimizer', 'architecture']) AS factor, unnest([optimizer, architecture]) AS group_name
        FROM scoped
    )
    GROUP BY ALL
), contenders AS (
    SELECT *, avg_convergence_epoch - min(avg_convergence_epoch) OVER contest <= 1e-9 AS fast,
           avg_loss - min(avg_loss) OVER contest <= 1e-9 AS good
    FROM summaries
    WINDOW contest AS (PARTITION BY file_id, scope, factor)
)
SELECT * EXCLUDE (met, fast, good), met = min(met) FILTER (fast) OVER rivals AS is_fastest,
       coalesce(met = min(met) FILTER (good) OVER rivals, false) AS is_best
FROM contenders
WINDOW rivals AS (PARTITION BY file_id, scope, factor)
