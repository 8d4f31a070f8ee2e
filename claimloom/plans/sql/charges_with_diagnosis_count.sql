SELECT id AS charge_id, count(dxcode) AS codes
FROM tbltransaction LEFT JOIN tbltransaction_dx ON transactionid = id
GROUP BY id
