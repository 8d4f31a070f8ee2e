-- Each sent claim with the time of its first answer.
SELECT c.id AS claim_id, c.payerid AS payer_id, c.submitteddate AS submitted_date,
       min(e.postdate) AS answered_at
FROM tblclaims c
LEFT JOIN tbltransaction_detail e
       ON e.claimid = c.id AND e.type IN (3, 5) AND e.postdate >= c.submitteddate
WHERE c.payerid IS NOT NULL AND c.submitteddate IS NOT NULL
GROUP BY ALL
