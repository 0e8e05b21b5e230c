-- Each prediction of a known run once. Loss, slope and metric are null unless it can be scored.
WITH known AS (
    SELECT *, y_true AS y, y_pred AS p, least(greatest(p, 1e-12), 1 - 1e-12) AS q,
           problem_name = 'regression' AS continuous, isfinite(p) AND if(continuous, isfinite(y), y IN (0, 1)) AS scored
    FROM (SELECT DISTINCT ON (prediction_id) * FROM prediction_logs)
    JOIN run_records USING (run_id)
)
SELECT prediction_id, run_id, split, scored_at, problem_name,
       if(scored, if(continuous, pow(y - p, 2), -(y * ln(q) + (1 - y) * ln(1 - q))), NULL) AS loss,
       if(scored, if(continuous, 2 * (p - y), -(y / q - (1 - y) / (1 - q))), NULL) AS slope,
       if(scored, if(continuous, abs(y - p), ((p >= 0.5) = (y = 1))::DOUBLE), NULL) AS metric
FROM known
