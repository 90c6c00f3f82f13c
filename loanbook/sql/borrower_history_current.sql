SELECT borrower_id, province_code, credit_score_band, is_active, is_thin_file, onboarded_at, version_id, valid_from
FROM borrower_history WHERE valid_to IS NULL
