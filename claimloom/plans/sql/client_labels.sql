SELECT id AS client_id,
       if(count(name) OVER namesakes > 1,
          concat(min(name) OVER namesakes, ' (', code, ')'), name) AS client
FROM tblclient
WINDOW namesakes AS (PARTITION BY lower(rtrim(name, ' ')))
