-- uses: ledger_entries
SELECT entry_id, posted_to AS charge_id, row_number() OVER account AS position, amount,
       sum(coalesce(amount, 0)) OVER account AS balance
FROM ledger_entries
WHERE posted_to IS NOT NULL
WINDOW account AS (PARTITION BY posted_to ORDER BY entry_id)
