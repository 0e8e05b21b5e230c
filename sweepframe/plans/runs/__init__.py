"""Jobs that process specs, run records, result files and logs."""
