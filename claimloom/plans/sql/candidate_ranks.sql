-- uses: candidate_entries
SELECT charge_key, entry_id AS transaction_id, seq FROM candidate_entries
