-- uses: ledger_entries
SELECT entry_id,
       min(entry_id) OVER (PARTITION BY posted_to, claim_id, amount, post_date::DATE)
           AS original_id,
       posted_to AS charge_id, claim_id, amount
FROM ledger_entries
WHERE type_id = 3 AND amount < 0
  AND posted_to IS NOT NULL AND claim_id IS NOT NULL AND post_date IS NOT NULL
QUALIFY entry_id > original_id
