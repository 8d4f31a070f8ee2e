-- uses: charge_key, key_answers
SELECT k.charge_id, a.entry_id AS answer_entry_id, a.charge_id AS answered_charge_id
FROM charge_key k LEFT JOIN key_answers a USING (match_key)
