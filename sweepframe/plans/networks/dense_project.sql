SELECT row_id,
       [list_sum([(v - feature_mean[i]) / feature_std[i] * layers[1].w[i][j] FOR v, i IN features])
        FOR j IN generate_series(1, len(layers[1].w[1]))] AS projection
FROM {{labelled_samples}}
JOIN {{most_trained_networks}} USING (problem_name)
WHERE finite AND problem_name = 'regression'
