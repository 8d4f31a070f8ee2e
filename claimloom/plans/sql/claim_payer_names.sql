SELECT c.id AS claim_id, payerid AS payer_id, ifnull(longname, name) AS name
FROM tblclaims c LEFT JOIN tblpayer p ON p.id = payerid
