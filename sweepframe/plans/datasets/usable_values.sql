-- One row per feature of every usable sample.
SELECT problem_name, row_id, label, unnest(names) AS feature, unnest(features) AS x
FROM {{labelled_samples}}
WHERE usable
