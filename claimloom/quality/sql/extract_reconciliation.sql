-- uses: ledger_entries, candidate_entries
SELECT CASE WHEN e.type_id IS NULL OR e.type_id NOT IN (1, 3) THEN 'other_type'
            WHEN c.seq IS NULL THEN 'payment_not_candidate'
            WHEN c.seq > 1 THEN 'superseded'
            WHEN e.payer_id IS NULL THEN 'no_payer'
            ELSE 'extracted' END AS fate,
       count(*) AS entries, sum(coalesce(e.amount, 0)) AS amount
FROM ledger_entries e
LEFT JOIN candidate_entries c USING (entry_id)
GROUP BY fate
