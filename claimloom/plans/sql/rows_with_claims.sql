-- uses: ledger_rows
SELECT r.*, payerid AS payer_id, submitteddate AS submitted_date
FROM ledger_rows r LEFT JOIN tblclaims ON id = claim_id
