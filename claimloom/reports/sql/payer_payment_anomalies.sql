-- uses: ledger_entries
WITH weeks AS (
    SELECT payer_id, date_trunc('week', post_date)::DATE AS week_start, sum(-amount) AS received
    FROM ledger_entries
    WHERE type_id = 3 AND post_date IS NOT NULL AND payer_id IS NOT NULL
    GROUP BY ALL
),
calendar AS (
    SELECT payer_id,
           unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE
               AS week_start
    FROM weeks
    GROUP BY payer_id
),
series AS (
    SELECT payer_id, week_start, coalesce(received, 0) AS cash
    FROM calendar LEFT JOIN weeks USING (payer_id, week_start)
)
SELECT w.payer_id, w.week_start, w.cash, avg(r.cash) AS usual_cash,
       (w.cash::DOUBLE - usual_cash) / stddev_samp(r.cash) AS z_score
FROM series w
JOIN series r ON r.payer_id = w.payer_id AND w.week_start - r.week_start BETWEEN 7 AND 84
GROUP BY w.payer_id, w.week_start, w.cash
HAVING count(*) = 12 AND count(DISTINCT r.cash) > 1 AND abs(z_score) > 3
