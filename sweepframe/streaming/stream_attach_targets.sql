SELECT *
FROM {{stage_dataset}}
WHERE row_id IN (SELECT row_id FROM building_features INTERSECT SELECT row_id FROM building_targets)
