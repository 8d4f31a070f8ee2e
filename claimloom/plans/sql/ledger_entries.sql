-- Each entry once with all that is known about it. posted_to is its charge id, existing or not.
-- uses: charge_key
SELECT e.id AS entry_id, e.transactionid AS posted_to, e.type AS type_id, e.amount,
       e.claimid AS claim_id, e.postdate AS post_date,
       t.id AS charge_id, t.servicedate AS service_date, t.cpt AS cpt_code,
       t.clientid AS client_id, t.providerid AS provider_id,
       t.procedureid AS procedure_id, t.performinglabid AS lab_id,
       coalesce(k.charge_key, '') AS charge_key, coalesce(k.match_key, '') AS match_key,
       c.id IS NOT NULL AS has_claim, c.payerid AS payer_id, c.submitteddate AS submitted_date,
       CASE WHEN length(e.type::VARCHAR) > 2 THEN '*' ELSE e.type::VARCHAR END AS written_type
FROM (SELECT DISTINCT * FROM tbltransaction_detail) e
LEFT JOIN tbltransaction t ON t.id = e.transactionid
LEFT JOIN charge_key k ON k.charge_id = t.id
LEFT JOIN tblclaims c ON c.id = e.claimid
