-- uses: charge_advice, ledger_entries
SELECT e.match_key, e.entry_id, e.charge_id, e.post_date, a.remittance_id
FROM charge_advice a JOIN ledger_entries e ON e.entry_id = a.transaction_id
WHERE a.seq = 1
