-- uses: candidate_entries
SELECT entry_id, charge_id,
       CASE WHEN claim_id IS NULL THEN 'no_claim' WHEN has_claim THEN 'no_payer'
            ELSE 'unknown_claim' END AS reason,
       lead(payer_id IGNORE NULLS) OVER (PARTITION BY match_key ORDER BY seq) AS earlier_payer_id
FROM candidate_entries
QUALIFY seq = 1 AND payer_id IS NULL
