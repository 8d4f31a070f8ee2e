-- uses: ledger_entries
SELECT entry_id, charge_id, row_number() OVER bills AS bill_number,
       lag(entry_id) OVER bills AS previous_entry_id,
       payer_id, lag(payer_id) OVER bills AS previous_payer_id,
       payer_id IS DISTINCT FROM previous_payer_id AS payer_changed,
       (post_date::DATE - lag(post_date::DATE) OVER bills)::INT AS days_since
FROM ledger_entries
WHERE type_id = 1 AND charge_id IS NOT NULL
WINDOW bills AS (PARTITION BY match_key ORDER BY entry_id)
QUALIFY bill_number > 1
