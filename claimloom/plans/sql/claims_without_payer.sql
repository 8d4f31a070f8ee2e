SELECT id AS claim_id, payerid AS payer_id, submitteddate AS submitted_date
FROM tblclaims
WHERE payerid IS NULL AND submitteddate IS NOT NULL
