-- A reversal takes back the last payment since which the cash of that amount has evened out.
-- uses: distinct_ledger_rows
WITH cash AS (
    SELECT *, sum(amount) OVER (
        PARTITION BY charge_id, claim_id, abs(amount) ORDER BY entry_id) AS balance
    FROM distinct_ledger_rows
    WHERE type_id = 3)
SELECT r.entry_id AS reversal_id, r.charge_id, r.claim_id, r.amount, p.entry_id AS payment_id,
       (r.post_date::DATE - p.post_date::DATE)::INT AS days_held
FROM cash r
LEFT JOIN cash p
       ON p.charge_id = r.charge_id AND p.claim_id IS NOT DISTINCT FROM r.claim_id
      AND p.amount = -r.amount AND p.entry_id < r.entry_id AND p.balance - p.amount = r.balance
WHERE r.amount > 0
QUALIFY row_number() OVER (PARTITION BY r.entry_id ORDER BY p.entry_id DESC) = 1
