-- Bills and unremitted payments, numbered within their key.
-- uses: ledger_entries
SELECT e.*, row_number() OVER (PARTITION BY match_key ORDER BY entry_id DESC) AS seq
FROM ledger_entries e
WHERE type_id = 1
   OR (type_id = 3 AND amount < 0 AND payer_id IS NOT NULL AND charge_id IS NOT NULL
       AND NOT EXISTS (SELECT 1 FROM ledger_entries r
                       WHERE r.charge_id = e.charge_id AND contains(r.written_type, '5')))
