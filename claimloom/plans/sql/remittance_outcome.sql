-- uses: latest_charges, charge_advice, remittance_advice_lists
SELECT b.transaction_id, b.charge_id, b.type_id,
       if(b.type_id = 3, b.post_date, a.post_date) AS remittance_date,
       coalesce(l.advice_list, if(b.type_id = 3, 'PWA', NULL)) AS advice_list
FROM latest_charges b
LEFT JOIN (SELECT * FROM charge_advice WHERE seq = 1) a
       ON lower(rtrim(a.charge_key, ' ')) = lower(rtrim(b.charge_key, ' '))
LEFT JOIN remittance_advice_lists l ON l.remittance_id = a.remittance_id
