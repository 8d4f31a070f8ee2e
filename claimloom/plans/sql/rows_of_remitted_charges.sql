-- uses: payment_rows, ledger_entries
SELECT * FROM payment_rows
WHERE charge_id IN (SELECT posted_to FROM ledger_entries WHERE contains(written_type, '5'))
