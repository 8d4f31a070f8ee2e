-- The keyed extract over the entries posted before the last close.
WITH closed AS (SELECT * FROM tbltransaction_detail WHERE postdate < TIMESTAMP '2024-07-01')
SELECT * FROM (WITH tbltransaction_detail AS (SELECT * FROM closed) SELECT * FROM {{keyed_extract}})
