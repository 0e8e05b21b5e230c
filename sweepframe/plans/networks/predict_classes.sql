SELECT network_id, row_id, p AS probability, (p >= 0.5)::INT AS predicted_class
FROM {{network_outputs}}
WHERE problem_name = 'classification' AND steps_done > 0
