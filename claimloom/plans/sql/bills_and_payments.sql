-- uses: distinct_ledger_rows
SELECT * FROM distinct_ledger_rows WHERE type_id = 1 OR (type_id = 3 AND amount < 0)
