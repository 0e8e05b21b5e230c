SELECT file_id, record_no, sweep_id, problem_name, architecture, optimizer, learning_rate, batch, epochs_ran,
       final_val_loss, (len(val_loss_history) - len([v FOR v IN val_loss_history IF isfinite(v)]))::INT
           AS non_finite_epochs,
       test_metric
FROM {{filed_runs}}
