SELECT
    CAST(timezone('UTC', r.extract_ts) AS TIMESTAMP) AS run_ts,
    count(*) FILTER (WHERE h.valid_from = CAST(timezone('UTC', r.extract_ts) AS TIMESTAMP)) AS versions_opened,
    count(*) FILTER (WHERE h.valid_to = CAST(timezone('UTC', r.extract_ts) AS TIMESTAMP)) AS versions_closed,
    count(*) FILTER (
        WHERE h.valid_to = CAST(timezone('UTC', r.extract_ts) AS TIMESTAMP)
            AND h.borrower_id NOT IN (SELECT s.borrower_id FROM history_source AS s WHERE s.extract_ts = r.extract_ts)
    ) AS borrowers_deleted,
    (SELECT count(*) FROM history_source AS s WHERE s.extract_ts = r.extract_ts) AS open_versions
FROM history_runs AS r
CROSS JOIN borrower_history AS h
GROUP BY r.extract_ts
