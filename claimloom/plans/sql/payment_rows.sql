-- uses: ledger_rows
SELECT * FROM ledger_rows WHERE type_id = 3 AND amount < 0
