-- uses: claims_extract
SELECT ['month', 'payer', 'group', 'all'][
           bit_count(grouping(payer_group, payer_id, submitted_month)) + 1] AS level,
       payer_group, payer_id, submitted_month, count(*) AS bills,
       count(remittance_date) AS answered, count(DISTINCT client_id) AS client_count
FROM (SELECT *, date_trunc('month', submitted_date)::DATE AS submitted_month FROM claims_extract)
GROUP BY ROLLUP (payer_group, payer_id, submitted_month)
HAVING bills > 0
