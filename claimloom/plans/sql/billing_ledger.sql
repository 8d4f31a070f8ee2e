-- uses: ledger_entries
SELECT charge_id, entry_id AS transaction_id, charge_key, type_id, service_date,
       amount AS charged_amount, cpt_code, payer_id, submitted_date, client_id, provider_id,
       post_date, amount
FROM ledger_entries
