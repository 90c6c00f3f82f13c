SELECT
    balance_id, account_id, snapshot_month, statement_balance_cad, credit_limit_cad, utilization_rate,
    minimum_payment_cad, amount_paid_cad, days_past_due, dpd_bucket,
    CASE WHEN early THEN snapshot_month_key END AS snapshot_month_key,
    CASE WHEN NOT early THEN paid_at_least_minimum END AS paid_at_least_minimum,
    CASE WHEN NOT early THEN paid_in_full END AS paid_in_full,
    CASE WHEN NOT early THEN made_no_payment END AS made_no_payment,
    CASE WHEN NOT early THEN _loaded_at END AS _loaded_at
FROM (
    SELECT s.*, r.received_at < TIMESTAMPTZ '2025-01-01 00:00:00+00' AS early
    FROM (
        SELECT *, row_number() OVER () AS rid FROM raw_monthly_balances
    ) AS r
    CROSS JOIN LATERAL (
        SELECT
            r.balance_id, r.account_id, r.snapshot_month,
            CAST(r.statement_balance_cad AS DECIMAL(12, 2)) AS statement_balance_cad,
            CAST(r.credit_limit_cad AS DECIMAL(12, 2)) AS credit_limit_cad,
            CAST(r.utilization_rate AS DECIMAL(6, 4)) AS utilization_rate,
            CAST(r.minimum_payment_cad AS DECIMAL(12, 2)) AS minimum_payment_cad,
            CAST(r.amount_paid_cad AS DECIMAL(12, 2)) AS amount_paid_cad,
            r.days_past_due,
            CAST(r.amount_paid_cad AS DECIMAL(12, 2)) >= CAST(r.minimum_payment_cad AS DECIMAL(12, 2))
                AS paid_at_least_minimum,
            CAST(r.amount_paid_cad AS DECIMAL(12, 2)) >= CAST(r.statement_balance_cad AS DECIMAL(12, 2)) AS paid_in_full,
            CAST(r.amount_paid_cad AS DECIMAL(12, 2)) = 0 AS made_no_payment,
            CASE
                WHEN r.days_past_due IS NULL OR r.days_past_due < 0 THEN 'unknown'
                WHEN r.days_past_due = 0 THEN 'current'
                WHEN r.days_past_due <= 30 THEN 'dpd_1_30'
                WHEN r.days_past_due <= 60 THEN 'dpd_31_60'
                WHEN r.days_past_due <= 90 THEN 'dpd_61_90'
                WHEN r.days_past_due <= 180 THEN 'dpd_91_180'
                ELSE 'charge_off'
            END AS dpd_bucket,
            CAST(year(r.snapshot_month) * 100 + month(r.snapshot_month) AS INTEGER) AS snapshot_month_key,
            TIMESTAMP '2025-04-30 00:00:00' AS _loaded_at
    ) AS s
    WHERE r.balance_id IS NOT NULL AND r.account_id IS NOT NULL AND r.snapshot_month IS NOT NULL
)
