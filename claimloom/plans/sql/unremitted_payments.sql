-- uses: billing_candidates
SELECT * EXCLUDE (seq) FROM billing_candidates WHERE type_id = 3
