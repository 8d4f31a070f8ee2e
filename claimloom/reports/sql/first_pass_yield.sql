-- uses: claim_lines
SELECT payer_id, date_trunc('month', submitted_date)::DATE AS first_month, count(*) AS procedures,
       count(*) FILTER (WHERE claim_paid) AS paid_at_once,
       count(*) FILTER (WHERE ever_paid AND NOT claim_paid) AS paid_later,
       paid_at_once / procedures AS first_pass_share
FROM (
    SELECT *, if(rtrim(labtestidentifier, ' ') <> '', 'key ' || match_key, 'id ' || id) AS unit,
           bool_or(is_paid) OVER (PARTITION BY unit) AS ever_paid,
           bool_or(is_paid) OVER (PARTITION BY unit, claim_id) AS claim_paid
    FROM claim_lines JOIN tbltransaction ON id = charge_id
    QUALIFY row_number() OVER (PARTITION BY unit ORDER BY submitted_date NULLS LAST, claim_id) = 1
)
GROUP BY payer_id, first_month
