-- uses: claims_extract
WITH carried AS (
    SELECT payer_id, unnest(list_distinct(string_split(upper(advice_list), ';'))) AS code
    FROM claims_extract
)
SELECT payer_id, code, count(*) AS bills, count(*) / all_bills AS share,
       row_number() OVER (PARTITION BY payer_id ORDER BY count(*) DESC, code)::INT AS position
FROM carried
JOIN (SELECT payer_id, count(*) AS all_bills FROM claims_extract GROUP BY payer_id) USING (payer_id)
WHERE code <> ''
GROUP BY payer_id, code, all_bills
QUALIFY position <= 10
