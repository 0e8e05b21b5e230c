SELECT prediction_id, run_id, loss AS row_loss, slope / count(*) OVER (PARTITION BY run_id, split) AS gradient
FROM {{logged_scores}}
WHERE loss IS NOT NULL
