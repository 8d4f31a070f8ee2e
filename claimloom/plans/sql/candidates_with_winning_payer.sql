-- uses: candidate_entries, payer_labels
SELECT entry_id AS transaction_id, seq, payer_id, if(seq = 1, payer, NULL) AS payer
FROM candidate_entries LEFT JOIN payer_labels USING (payer_id)
