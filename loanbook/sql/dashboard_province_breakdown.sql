SELECT
    b.province_code,
    CAST(count(DISTINCT a.account_id) AS BIGINT) AS account_count,
    CAST((20000 * count(*) FILTER (WHERE a.is_delinquent) + count(*)) // (2 * count(*)) AS DOUBLE) / 100
        AS delinquency_rate_pct
FROM stg_accounts AS a
INNER JOIN stg_borrowers AS b ON a.borrower_id = b.borrower_id
GROUP BY b.province_code
