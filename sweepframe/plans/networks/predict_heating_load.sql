SELECT network_id, row_id, p AS prediction, if(isfinite(label) AND isfinite(p), label - p, NULL) AS residual
FROM {{network_outputs}}
WHERE problem_name = 'regression' AND steps_done > 0
