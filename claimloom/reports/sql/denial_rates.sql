-- uses: claim_lines
SELECT payer_id, date_trunc('month', submitted_date)::DATE AS submitted_month,
       count(*) AS line_count, count(*) FILTER (WHERE is_paid) AS paid_lines,
       count(*) FILTER (WHERE is_denied) AS denied_lines,
       denied_lines / nullif(paid_lines + denied_lines, 0) AS denial_rate,
       sum(if(is_denied, billed, 0)) AS denied_amount
FROM claim_lines
GROUP BY payer_id, submitted_month
