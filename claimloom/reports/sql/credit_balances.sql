-- uses: ledger_entries, running_charge_balance
SELECT e.charge_id, -last(balance) OVER onward AS credit, entry_id AS since_entry_id,
       post_date AS since, (DATE '2025-01-01' - post_date::DATE)::INT AS days_in_credit
FROM ledger_entries e JOIN running_charge_balance USING (entry_id)
WHERE e.charge_id IS NOT NULL
WINDOW onward AS (
    PARTITION BY e.charge_id ORDER BY entry_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
QUALIFY max(balance) OVER onward < 0 AND balance - coalesce(e.amount, 0) >= 0
