-- uses: ledger_rows
SELECT * FROM ledger_rows WHERE regexp_full_match(type_id::VARCHAR, '3|3[^5]|[^5]3')
