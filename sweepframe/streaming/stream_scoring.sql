SELECT row_id, scanner_id, network_id, p AS probability, (p >= 0.5)::INT AS predicted_class
FROM {{network_outputs}}
JOIN banknote_scans USING (row_id)
WHERE p IS NOT NULL
  AND network_id = (SELECT network_id FROM {{most_trained_networks}} WHERE problem_name = 'classification')
