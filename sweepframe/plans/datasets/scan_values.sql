-- Every scan, with null for NaN and 0.0 for -0.0.
SELECT row_id, scanner_id, nullif(COLUMNS('^f\d$'), 'NaN') + 0.0, class_label
FROM banknote_scans
