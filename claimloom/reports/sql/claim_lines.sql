-- Each pair of charge and claim in the ledger whose claim has a payer.
-- uses: ledger_entries
SELECT posted_to AS charge_id, claim_id, payer_id, submitted_date, procedure_id, match_key,
       e.charge_id IS NOT NULL AS has_charge,
       coalesce(sum(amount) FILTER (WHERE type_id = 1), 0) AS billed,
       coalesce(sum(-amount) FILTER (WHERE type_id = 3), 0) AS paid,
       count(*) FILTER (WHERE type_id = 3 AND amount < 0) > 0 AS is_paid,
       min(entry_id) FILTER (WHERE type_id = 5) AS remittance_entry_id,
       remittance_entry_id IS NOT NULL AND NOT is_paid AS is_denied
FROM ledger_entries e
WHERE posted_to IS NOT NULL AND payer_id IS NOT NULL
GROUP BY posted_to, claim_id, payer_id, submitted_date, procedure_id, match_key, has_charge
