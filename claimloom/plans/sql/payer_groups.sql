SELECT p.id AS payer_id, f.description AS payer_group,
       (SELECT count(*) FROM tblclaims WHERE payerid = p.id) AS claims
FROM tblpayer p
LEFT JOIN tblfinancialclass f ON f.id = p.financialclassid
