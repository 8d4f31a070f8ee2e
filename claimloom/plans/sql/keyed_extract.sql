-- The extract with the key of each row.
-- uses: latest_charges, remittance_outcome, primary_diagnosis
-- uses: payer_labels, client_labels, provider_labels
SELECT lower(rtrim(b.charge_key, ' ')) AS match_key,
       b.charge_id, b.submitted_date, o.remittance_date, b.cpt_code, d.code AS diagnosis_code,
       payer, payer_id, payer_group, client, client_id, provider, provider_id, o.advice_list
FROM latest_charges b
JOIN remittance_outcome o USING (transaction_id)
JOIN primary_diagnosis d USING (transaction_id)
LEFT JOIN payer_labels USING (payer_id)
LEFT JOIN client_labels USING (client_id)
LEFT JOIN provider_labels USING (provider_id)
