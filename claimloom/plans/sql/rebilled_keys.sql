-- uses: charge_key
SELECT match_key, count(*) AS charges FROM charge_key GROUP BY match_key HAVING charges > 1
