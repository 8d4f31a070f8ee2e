SELECT id AS client_id, name,
       nullif(count(name) OVER (PARTITION BY lower(rtrim(name, ' '))), 0) AS namesakes
FROM tblclient
