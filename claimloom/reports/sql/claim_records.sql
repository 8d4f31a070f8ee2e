-- uses: ledger_entries, stated_advice_rows
WITH lines AS (
    SELECT claim_id, posted_to, cpt_code,
           coalesce(sum(amount) FILTER (WHERE type_id = 1), 0) AS billed,
           coalesce(sum(-amount) FILTER (WHERE type_id = 3), 0) AS paid,
           ['open', 'denied', 'paid'][
               max(CASE WHEN type_id = 3 AND amount < 0 THEN 3 WHEN type_id = 5 THEN 2 ELSE 1 END)
           ] AS outcome,
           list_sort(list_distinct(flatten(list(coalesce(codes, []))))) AS advice_codes
    FROM ledger_entries
    LEFT JOIN (
        SELECT entry_id, list(upper(replace(code, ' ', ''))) AS codes
        FROM stated_advice_rows GROUP BY entry_id) USING (entry_id)
    WHERE posted_to IS NOT NULL
    GROUP BY claim_id, posted_to, cpt_code
    HAVING bool_or(type_id IN (1, 3, 5)))
SELECT c.id AS claim_id, payerid AS payer_id, submitteddate AS submitted_date,
       coalesce(sum(l.billed), 0) AS billed, coalesce(sum(l.paid), 0) AS paid,
       if(count(DISTINCT outcome) > 1, 'mixed', any_value(outcome)) AS status,
       coalesce(list(
           {charge_id: posted_to, cpt_code: cpt_code, billed: l.billed, paid: l.paid,
            outcome: outcome, advice_codes: advice_codes} ORDER BY posted_to
       ) FILTER (WHERE posted_to IS NOT NULL), []) AS lines
FROM tblclaims c LEFT JOIN lines l ON l.claim_id = c.id
GROUP BY c.id, payerid, submitteddate
