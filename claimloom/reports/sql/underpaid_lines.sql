-- uses: claim_lines
WITH paid_lines AS (SELECT * FROM claim_lines WHERE paid > 0 AND procedure_id IS NOT NULL),
usual AS (
    SELECT payer_id, procedure_id, list(paid ORDER BY paid)[(count(*) + 1) // 2] AS usual_paid
    FROM paid_lines
    GROUP BY payer_id, procedure_id
    HAVING count(*) >= 5
)
SELECT charge_id, claim_id, payer_id, procedure_id, paid, usual_paid, usual_paid - paid AS shortfall
FROM paid_lines JOIN usual USING (payer_id, procedure_id)
WHERE paid * 5 < usual_paid * 4
