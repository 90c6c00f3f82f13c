SELECT * FROM (
    WITH r AS (SELECT DISTINCT extract_ts, borrower_id, lower(credit_score_band) AS band FROM borrower_extracts),
    t AS (SELECT extract_ts, lead(extract_ts) OVER (ORDER BY extract_ts) AS next_ts FROM (SELECT DISTINCT extract_ts FROM r))
    SELECT
        CAST(timezone('UTC', a.extract_ts) AS TIMESTAMP) AS from_extract_ts,
        CAST(timezone('UTC', t.next_ts) AS TIMESTAMP) AS to_extract_ts,
        a.band AS from_band,
        b.band AS to_band,
        CAST(count(DISTINCT a.borrower_id) AS BIGINT) AS borrowers
    FROM r AS a
    INNER JOIN t ON a.extract_ts = t.extract_ts AND t.next_ts IS NOT NULL
    INNER JOIN r AS b ON b.borrower_id = a.borrower_id AND b.extract_ts = t.next_ts
    GROUP BY 1, 2, 3, 4
)
