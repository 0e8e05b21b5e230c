-- Each network's output p for every sample of its problem; null where a feature is not finite.
SELECT network_id, problem_name, steps_done, row_id, label, usable, p
FROM {{labelled_samples}}
JOIN networks USING (problem_name)
LEFT JOIN (SELECT network_id, row_id, x[1] AS p FROM {{layer_values}} WHERE is_last) USING (network_id, row_id)
