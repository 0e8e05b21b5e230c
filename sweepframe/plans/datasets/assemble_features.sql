SELECT row_id, features, label
FROM {{labelled_samples}}
WHERE usable AND problem_name = 'regression'
