-- uses: claims_extract
WITH bills AS (
    SELECT upper(rtrim(cpt_code, ' ')) AS cpt, upper(rtrim(diagnosis_code, ' ')) AS diagnosis,
           payer_id, remittance_date, advice_list,
           count(*) OVER (PARTITION BY cpt, diagnosis, advice_list) AS uses
    FROM claims_extract
)
SELECT cpt AS cpt_code, diagnosis AS diagnosis_code, count(*) AS bills,
       count(DISTINCT payer_id) AS payers, count(*) - count(remittance_date) AS unanswered,
       count(*) FILTER (WHERE advice_list = 'PWA') AS paid_without_advice,
       first(advice_list ORDER BY uses DESC, advice_list) FILTER (WHERE advice_list <> 'PWA')
           AS usual_advice
FROM bills
GROUP BY cpt, diagnosis
