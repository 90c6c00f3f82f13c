SELECT snapshot_month, credit_score_risk_label,
    CAST(count(DISTINCT account_id) AS BIGINT) AS account_count,
    CAST(sum(statement_balance_cad) AS DECIMAL(38, 2)) AS total_balance_cad,
    CAST(sum(estimated_loss_exposure_cad) AS DECIMAL(38, 2)) AS total_loss_cad,
    CASE WHEN sum(statement_balance_cad) = 0 OR sum(statement_balance_cad) IS NULL THEN 0.0
        ELSE CAST(sum(estimated_loss_exposure_cad) AS DOUBLE) / CAST(sum(statement_balance_cad) AS DOUBLE) END AS ecl_rate
FROM credit_report GROUP BY snapshot_month, credit_score_risk_label
