-- uses: ledger_rows
SELECT DISTINCT * FROM ledger_rows
