SELECT type AS type_id, count(*) AS rows,
       CASE WHEN type NOT BETWEEN -9 AND 99 THEN '* ' ELSE left(type || ' ', 2) END AS written
FROM tbltransaction_detail
GROUP BY type
