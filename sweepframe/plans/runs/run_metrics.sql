SELECT run_id, epochs_ran, final_train_loss, final_val_loss, best_val_loss, best_epoch, band, convergence_epoch
FROM {{recorded_runs}}
