-- uses: claim_lines, advice_with_entries
SELECT payer_id, code, count(*) FILTER (WHERE is_denied) AS denied_lines,
       sum(if(is_denied, billed, 0)) AS denied_amount, denied_lines / count(*) AS denial_rate
FROM claim_lines
JOIN (SELECT DISTINCT charge_id, claim_id, upper(replace(code, ' ', '')) AS code
      FROM advice_with_entries WHERE type_id = 5) USING (charge_id, claim_id)
GROUP BY payer_id, code
HAVING denied_lines > 0
