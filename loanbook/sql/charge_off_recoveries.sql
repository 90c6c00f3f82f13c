SELECT *, CASE WHEN charged_off_balance_cad <> 0
    THEN 1 - CAST(recovered_cad AS DOUBLE) / CAST(charged_off_balance_cad AS DOUBLE) END AS loss_rate
FROM (
    SELECT q.charge_off_quarter, CAST(m.months_since AS INTEGER) AS months_since, count(DISTINCT q.account_id) AS accounts,
        CAST(any_value(q.quarter_balance) AS DECIMAL(38, 2)) AS charged_off_balance_cad,
        CAST(coalesce(sum(p.settled_cad), 0) AS DECIMAL(38, 2)) AS recovered_cad
    FROM (
        SELECT *, CAST(date_trunc('quarter', month) AS DATE) AS charge_off_quarter,
            sum(coalesce(statement_balance_cad, 0)) OVER (PARTITION BY date_trunc('quarter', month)) AS quarter_balance
        FROM (
            SELECT * FROM monthly_statements WHERE dpd_bucket = 'charge_off'
            QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY month) = 1
        )
    ) AS q
    INNER JOIN (SELECT unnest(range(1, 1200)) AS months_since) AS m
        ON m.months_since <= date_diff('month', q.charge_off_quarter, (SELECT max(month) FROM monthly_statements)) - 2
    LEFT JOIN settled_by_month AS p
        ON p.account_id = q.account_id AND p.month > q.month AND date_diff('month', q.month, p.month) <= m.months_since
    GROUP BY q.charge_off_quarter, m.months_since
)
