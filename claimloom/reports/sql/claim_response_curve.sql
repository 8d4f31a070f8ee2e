-- uses: claim_answers
WITH waits AS (
    SELECT payer_id, coalesce(answered_at < DATE '2025-01-01', false) AS seen,
           (if(seen, answered_at::DATE, DATE '2025-01-01') - submitted_date::DATE)::INT AS waited
    FROM claim_answers
    WHERE submitted_date < DATE '2025-01-01'
),
steps AS (
    SELECT payer_id, waited AS duration_days, count(*) AS answered,
           (SELECT count(*) FROM waits o WHERE o.payer_id = w.payer_id AND o.waited >= w.waited)
               AS at_risk
    FROM waits w
    WHERE seen
    GROUP BY payer_id, waited
)
SELECT *, product(1 - answered / at_risk) OVER (PARTITION BY payer_id ORDER BY duration_days)
              AS still_open
FROM steps
