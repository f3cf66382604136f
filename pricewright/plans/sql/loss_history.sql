-- uses: epoch_values
PIVOT (FROM epoch_values WHERE metric_name IN ('loss', 'val_loss', 'mse', 'val_mse'))
ON metric_name IN ('loss', 'val_loss', 'mse', 'val_mse')
USING first(value)
GROUP BY run_id, epoch_no
