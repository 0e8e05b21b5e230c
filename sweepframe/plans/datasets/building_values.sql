-- Every building, with null for NaN and 0.0 for -0.0.
SELECT row_id, nullif(COLUMNS(* EXCLUDE row_id), 'NaN') + 0.0
FROM buildings
