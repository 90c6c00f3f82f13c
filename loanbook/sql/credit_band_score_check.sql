SELECT e.*, s.credit_score, s.scored_at, b.band_name AS score_band,
    CASE WHEN s.credit_score IS NULL THEN 'no_score' WHEN b.band_name IS NULL THEN 'no_band'
        WHEN e.delivered_band = b.band_name THEN 'agrees' ELSE 'differs' END AS outcome
FROM (SELECT DISTINCT extract_ts, borrower_id, lower(credit_score_band) AS delivered_band FROM borrower_extracts) e
LEFT JOIN LATERAL (
    SELECT credit_score, scored_at FROM borrower_scores x
    WHERE x.borrower_id = e.borrower_id AND x.credit_score IS NOT NULL AND x.scored_at <= e.extract_ts
    ORDER BY scored_at DESC, credit_score DESC LIMIT 1
) s ON true
LEFT JOIN LATERAL (
    SELECT band_name FROM risk_bands r WHERE s.credit_score BETWEEN r.min_score AND r.max_score ORDER BY band_id LIMIT 1
) b ON true
