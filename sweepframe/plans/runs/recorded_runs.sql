-- The measured runs of the run_records table.
SELECT * FROM {{measured_runs}} WHERE source = 'run_records'
