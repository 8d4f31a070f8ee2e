-- uses: ledger_entries
WITH movements AS (
    SELECT lab_id, date_trunc('month', post_date) AS posted, coalesce(type_id, 0) AS kind,
           sum(coalesce(amount, 0)) AS moved
    FROM ledger_entries
    WHERE post_date IS NOT NULL
    GROUP BY ALL
),
calendar AS (
    SELECT lab_id, unnest(generate_series(min(posted), max(posted), INTERVAL 1 MONTH)) AS shown
    FROM movements
    GROUP BY lab_id
)
SELECT c.lab_id, shown::DATE AS post_month,
       sum(if(posted < shown, moved, 0)) AS opening,
       sum(if(posted = shown AND kind = 1, moved, 0)) AS charged,
       sum(if(posted = shown AND kind = 3, moved, 0)) AS payer_payments,
       sum(if(posted = shown AND kind NOT IN (1, 3), moved, 0)) AS other_amount,
       sum(if(posted <= shown, moved, 0)) AS closing
FROM calendar c JOIN movements m ON c.lab_id IS NOT DISTINCT FROM m.lab_id
GROUP BY c.lab_id, shown
