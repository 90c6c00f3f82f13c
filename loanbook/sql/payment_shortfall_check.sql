SELECT snapshot_id, account_id, snapshot_month, payment_shortfall_cad
FROM credit_report WHERE payment_shortfall_cad < 0
