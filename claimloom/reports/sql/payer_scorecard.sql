-- uses: claims_extract
SELECT payer_id, payer, payer_group, count(*) AS bills, count(remittance_date) AS answered,
       count(*) FILTER (WHERE advice_list = 'PWA') AS paid_without_advice,
       avg(waited) FILTER (WHERE waited >= 0) AS mean_days,
       median(waited::DOUBLE) FILTER (WHERE waited >= 0) AS median_days
FROM (SELECT *, remittance_date::DATE - submitted_date::DATE AS waited FROM claims_extract)
GROUP BY ALL
