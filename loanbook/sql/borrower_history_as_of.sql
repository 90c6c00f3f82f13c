SELECT borrower_id, province_code, credit_score_band, is_active, is_thin_file, version_id, valid_from, valid_to
FROM borrower_history
WHERE valid_from <= TIMESTAMP '2025-02-15 00:00:00' AND (valid_to IS NULL OR valid_to > TIMESTAMP '2025-02-15 00:00:00')
