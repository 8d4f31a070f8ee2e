-- uses: candidate_entries, diagnosis_list
SELECT c.entry_id AS transaction_id, string_split(d.diagnosis_list, ';')[1] AS code
FROM candidate_entries c
LEFT JOIN diagnosis_list d USING (charge_id)
