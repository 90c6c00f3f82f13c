SELECT m.account_id, m.payment_month, CAST(sum(n.nsf_count) AS BIGINT) AS nsf_3m
FROM (
    SELECT account_id, payment_month FROM stg_payments
    WHERE is_nsf_return AND account_id IS NOT NULL AND payment_month IS NOT NULL
    GROUP BY 1, 2
) AS m
INNER JOIN (
    SELECT account_id, payment_month, count(*) AS nsf_count FROM stg_payments
    WHERE is_nsf_return AND account_id IS NOT NULL AND payment_month IS NOT NULL
    GROUP BY 1, 2
) AS n ON n.account_id = m.account_id AND n.payment_month BETWEEN m.payment_month - INTERVAL 2 MONTH AND m.payment_month
GROUP BY m.account_id, m.payment_month
HAVING sum(n.nsf_count) >= 2
