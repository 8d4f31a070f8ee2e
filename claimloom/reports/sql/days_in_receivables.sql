-- uses: receivables_rollforward
SELECT m.lab_id, m.post_month, m.closing,
       CASE WHEN sum(r.charged) > 0
            THEN m.closing::DOUBLE * (last_day(m.post_month) - min(r.post_month) + 1)
                 / sum(r.charged)::DOUBLE END AS days_outstanding
FROM receivables_rollforward m
JOIN receivables_rollforward r
  ON r.lab_id IS NOT DISTINCT FROM m.lab_id
 AND r.post_month BETWEEN m.post_month - INTERVAL 2 MONTH AND m.post_month
GROUP BY m.lab_id, m.post_month, m.closing
