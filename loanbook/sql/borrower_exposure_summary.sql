SELECT
    borrower_id, snapshot_month,
    CAST(count(DISTINCT account_id) AS BIGINT) AS account_count,
    CAST(sum(statement_balance_cad) AS DECIMAL(38, 2)) AS total_balance_cad,
    CAST(sum(credit_limit_cad) AS DECIMAL(38, 2)) AS total_limit_cad,
    max(days_past_due) AS max_days_past_due,
    CASE
        WHEN max(days_past_due) IS NULL OR max(days_past_due) < 0 THEN 'unknown'
        WHEN max(days_past_due) = 0 THEN 'current'
        WHEN max(days_past_due) <= 30 THEN 'dpd_1_30'
        WHEN max(days_past_due) <= 60 THEN 'dpd_31_60'
        WHEN max(days_past_due) <= 90 THEN 'dpd_61_90'
        WHEN max(days_past_due) <= 180 THEN 'dpd_91_180'
        ELSE 'charge_off'
    END AS worst_dpd_bucket,
    CAST(sum(estimated_loss_exposure_cad) AS DECIMAL(38, 2)) AS total_loss_exposure_cad
FROM credit_report
GROUP BY borrower_id, snapshot_month
