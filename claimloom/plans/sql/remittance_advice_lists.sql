-- uses: charge_advice
SELECT remittance_id,
       string_agg(replace(code, ' ', ''), ';' ORDER BY lower(rtrim(code, ' ')), code) AS advice_list
FROM charge_advice
WHERE remittance_id IS NOT NULL
GROUP BY remittance_id
