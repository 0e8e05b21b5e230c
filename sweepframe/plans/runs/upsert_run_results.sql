SELECT sweep_id, problem_name, architecture, optimizer, learning_rate, batch, source,
       coalesce(file_id, run_id) AS source_id, epochs_ran, test_metric
FROM {{measured_runs}}
QUALIFY row_number() OVER (
    PARTITION BY sweep_id, problem_name, architecture, optimizer, learning_rate, batch
    ORDER BY coalesce(written_at, finished_at) DESC, source = 'result_files' DESC, source_id DESC, record_no DESC
) = 1
