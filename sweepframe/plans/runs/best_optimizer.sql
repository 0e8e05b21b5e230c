SELECT sweep_id, fastest AS fastest_optimizer, fastest_avg_epoch, best AS best_optimizer, best_avg_loss
FROM {{sweep_winners}}
WHERE factor = 'optimizer'
