SELECT snapshot_id, account_id, snapshot_month, dpd_bucket, estimated_loss_exposure_cad
FROM credit_report WHERE dpd_bucket = 'charge_off' AND estimated_loss_exposure_cad <= 0
