-- The rows of both sample tables as named feature lists, flagged where they can be scored or learned from.
WITH samples AS (
    SELECT 'classification' AS problem_name, row_id, ['f1', 'f2', 'f3', 'f4'] AS names, [f1, f2, f3, f4] AS features,
           class_label::DOUBLE AS label, class_label IN (0, 1) AS label_fits
    FROM banknote_scans
    UNION ALL
    SELECT 'regression', row_id,
           ['relative_compactness', 'surface_area', 'wall_area', 'roof_area', 'overall_height', 'orientation',
            'glazing_area', 'glazing_area_distribution'],
           [relative_compactness, surface_area, wall_area, roof_area, overall_height, orientation,
            glazing_area, glazing_area_distribution],
           heating_load, isfinite(heating_load)
    FROM buildings
)
SELECT * EXCLUDE label_fits,
       len([x FOR x IN features IF isfinite(x)]) = len(features) AS finite,
       finite AND coalesce(label_fits, false) AS usable
FROM samples
