-- The measured runs of the intact result files.
SELECT * FROM {{measured_runs}} WHERE source = 'result_files'
