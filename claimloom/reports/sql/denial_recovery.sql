-- uses: claim_lines, ledger_entries
SELECT l.charge_id, l.claim_id, l.payer_id, d.entry_id AS denial_id, p.entry_id AS payment_id,
       -p.amount AS recovered_amount,
       (p.post_date::DATE - d.post_date::DATE)::INT AS days_to_recover
FROM claim_lines l
JOIN ledger_entries d ON d.entry_id = l.remittance_entry_id
ASOF LEFT JOIN (
    SELECT * FROM ledger_entries WHERE type_id = 3 AND amount < 0 AND charge_id IS NOT NULL
) p ON p.match_key = d.match_key AND d.entry_id < p.entry_id
WHERE l.is_denied AND l.has_charge
