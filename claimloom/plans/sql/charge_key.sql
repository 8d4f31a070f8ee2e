SELECT t.id AS charge_id,
       concat(t.labtestidentifier, l.longname, t.procedureid) AS charge_key,
       lower(rtrim(charge_key, ' ')) AS match_key
FROM tbltransaction t
LEFT JOIN tbllabcompany l ON l.id = t.performinglabid
