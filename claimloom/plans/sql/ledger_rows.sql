SELECT id AS entry_id, transactionid AS charge_id, type AS type_id, amount, claimid AS claim_id,
       postdate AS post_date
FROM tbltransaction_detail
