-- The value columns of both sample tables, in table order.
SELECT dataset, unnest(names) AS column_name, generate_subscripts(names, 1)::INT AS position
FROM (VALUES
    ('banknote_scans', ['f1', 'f2', 'f3', 'f4', 'class_label']),
    ('buildings', ['relative_compactness', 'surface_area', 'wall_area', 'roof_area', 'overall_height', 'orientation',
                   'glazing_area', 'glazing_area_distribution', 'heating_load', 'cooling_load'])
) AS listed(dataset, names)
