-- uses: ledger_entries
WITH RECURSIVE received AS (
    SELECT payer_id, procedure_id, -amount AS value
    FROM ledger_entries
    WHERE type_id = 3 AND amount < 0 AND payer_id IS NOT NULL AND procedure_id IS NOT NULL
),
fit (step, payer_id, level) AS (
    SELECT DISTINCT 0, payer_id, 1::DOUBLE FROM received
    UNION ALL
    SELECT step + 1, payer_id, sum(value)::DOUBLE / sum(base)
    FROM (
        SELECT step, payer_id, value,
               (sum(value) OVER same_test)::DOUBLE / sum(level) OVER same_test AS base
        FROM received JOIN fit USING (payer_id)
        WHERE step < 10
        WINDOW same_test AS (PARTITION BY procedure_id)
    )
    GROUP BY step, payer_id
),
fitted AS (SELECT * FROM received JOIN fit USING (payer_id) WHERE step = 10)
SELECT payer_id, count(*) AS payments, sum(value) AS paid,
       level / (SELECT avg(level) FROM fitted) AS rate_index
FROM fitted
GROUP BY payer_id, level
