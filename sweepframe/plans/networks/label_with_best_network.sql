SELECT row_id, network_id, p AS probability, (p >= 0.5)::INT AS predicted_class
FROM {{network_outputs}}
WHERE label IS NULL AND p IS NOT NULL AND network_id = (
    SELECT first(network_id ORDER BY loss, network_id)
    FROM {{evaluate_networks}}
    WHERE problem_name = 'classification' AND n > 0
)
