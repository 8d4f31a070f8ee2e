-- uses: charge_advice
SELECT remittance_id, count(DISTINCT lower(rtrim(charge_key, ' '))) AS key_count,
       count(DISTINCT transaction_id) AS entries, count(*) AS advice_rows
FROM charge_advice
WHERE remittance_id IS NOT NULL
GROUP BY remittance_id
HAVING key_count > 1
