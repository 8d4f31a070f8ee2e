-- uses: claims_extract
SELECT payer_id, count(*) AS row_count, count(nullif(advice_list, '')) AS with_advice,
       min(submitted_date) AS first_submitted, max(submitted_date) AS last_submitted
FROM claims_extract
GROUP BY payer_id
