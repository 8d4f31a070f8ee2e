-- uses: billing_ledger, candidate_entries
SELECT b.*, c.seq
FROM billing_ledger b
JOIN candidate_entries c ON c.entry_id = b.transaction_id
