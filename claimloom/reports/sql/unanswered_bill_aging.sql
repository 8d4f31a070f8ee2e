-- uses: claims_extract
SELECT payer_id,
       CASE WHEN age > 120 THEN '121+' WHEN age > 90 THEN '91-120' WHEN age > 60 THEN '61-90'
            WHEN age > 30 THEN '31-60' WHEN age <= 30 THEN '0-30' ELSE 'unknown' END AS bucket,
       count(*) AS bills, count(DISTINCT client_id) AS client_count,
       min(submitted_date) AS oldest_submitted
FROM (SELECT *, DATE '2025-01-01' - submitted_date::DATE AS age FROM claims_extract)
WHERE remittance_date IS NULL AND advice_list IS NULL
GROUP BY ALL
