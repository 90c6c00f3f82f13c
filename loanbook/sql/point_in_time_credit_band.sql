SELECT r.snapshot_id, r.account_id, r.borrower_id, r.snapshot_month,
    h.credit_score_band AS band_at_month_end,
    rb.risk_label AS risk_label_at_month_end,
    r.credit_score_risk_label
FROM credit_report AS r
LEFT JOIN borrower_history AS h
    ON h.borrower_id = r.borrower_id
    AND h.valid_from <= CAST(date_trunc('month', r.snapshot_month) + INTERVAL 1 MONTH AS TIMESTAMP)
    AND (h.valid_to IS NULL OR h.valid_to > CAST(date_trunc('month', r.snapshot_month) + INTERVAL 1 MONTH AS TIMESTAMP))
LEFT JOIN risk_bands AS rb ON rb.band_name = h.credit_score_band
