SELECT h.borrower_id, h.valid_from, h.valid_to,
    (SELECT min(n.valid_from) FROM borrower_history AS n WHERE n.borrower_id = h.borrower_id AND n.valid_from > h.valid_to)
        AS returned_at
FROM borrower_history AS h
WHERE h.valid_to IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM borrower_history AS n WHERE n.borrower_id = h.borrower_id AND n.valid_from = h.valid_to)
