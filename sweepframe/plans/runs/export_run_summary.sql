SELECT problem_name, optimizer, batch, learning_rate, architecture, len(train_loss_history)::INT AS epochs_ran,
       test_metric
FROM run_records
