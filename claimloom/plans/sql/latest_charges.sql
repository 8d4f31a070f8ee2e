-- uses: billing_candidates
SELECT * EXCLUDE (seq) FROM billing_candidates WHERE seq = 1 AND payer_id IS NOT NULL
