SELECT f.balance_id, f.account_id, f.snapshot_month,
    CAST(coalesce(n.cnt, 0) AS BIGINT) AS nsf_calendar_3m,
    f.nsf_trailing_3m,
    coalesce(n.cnt, 0) >= 2 AS is_high_nsf_risk_calendar,
    f.nsf_trailing_3m >= 2 AS is_high_nsf_risk
FROM features AS f
LEFT JOIN (
    SELECT k.account_id, k.m, count(*) AS cnt
    FROM (SELECT DISTINCT account_id, CAST(date_trunc('month', snapshot_month) AS DATE) AS m FROM features) AS k
    INNER JOIN stg_payments AS p
        ON p.account_id = k.account_id AND p.is_nsf_return
        AND p.payment_month BETWEEN k.m - INTERVAL 2 MONTH AND k.m
    GROUP BY k.account_id, k.m
) AS n ON n.account_id = f.account_id AND n.m = CAST(date_trunc('month', f.snapshot_month) AS DATE)
