WITH codes AS (
    SELECT name, min(code) AS code FROM tblclient WHERE rtrim(code, ' ') <> '' GROUP BY name
)
SELECT t.id AS charge_id, coalesce(m.code, c.name) AS client, m.code IS NOT NULL AS replaced
FROM tbltransaction t
LEFT JOIN tblclient c ON c.id = t.clientid
LEFT JOIN codes m ON m.name = c.name
