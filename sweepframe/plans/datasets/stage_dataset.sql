SELECT row_id, nullif(COLUMNS(* EXCLUDE row_id), 'NaN')
FROM (
    SELECT row_id, x1 AS relative_compactness, x2 AS surface_area, x3 AS wall_area, x4 AS roof_area,
           x5 AS overall_height, x6 AS orientation, x7 AS glazing_area, x8 AS glazing_area_distribution,
           y1 AS heating_load, y2 AS cooling_load
    FROM building_features
    FULL JOIN (SELECT DISTINCT row_id, y1, y2 FROM building_targets) USING (row_id)
)
