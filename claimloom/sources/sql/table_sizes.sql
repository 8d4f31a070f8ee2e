SELECT 'tbltransaction' AS table_name, count(*) AS row_count,
       count(DISTINCT t) AS distinct_rows
FROM tbltransaction t
UNION ALL
SELECT 'tbltransaction_detail' AS table_name, count(*) AS row_count,
       count(DISTINCT t) AS distinct_rows
FROM tbltransaction_detail t
UNION ALL
SELECT 'tblclaims' AS table_name, count(*) AS row_count,
       count(DISTINCT t) AS distinct_rows
FROM tblclaims t
UNION ALL
SELECT 'tblclaim_remittance_transaction_advice' AS table_name, count(*) AS row_count,
       count(DISTINCT t) AS distinct_rows
FROM tblclaim_remittance_transaction_advice t
UNION ALL
SELECT 'tbltransaction_dx' AS table_name, count(*) AS row_count,
       count(DISTINCT t) AS distinct_rows
FROM tbltransaction_dx t
UNION ALL
SELECT 'tbllabcompany' AS table_name, count(*) AS row_count,
       count(DISTINCT t) AS distinct_rows
FROM tbllabcompany t
UNION ALL
SELECT 'tblpayer' AS table_name, count(*) AS row_count,
       count(DISTINCT t) AS distinct_rows
FROM tblpayer t
UNION ALL
SELECT 'tblfinancialclass' AS table_name, count(*) AS row_count,
       count(DISTINCT t) AS distinct_rows
FROM tblfinancialclass t
UNION ALL
SELECT 'tblclient' AS table_name, count(*) AS row_count,
       count(DISTINCT t) AS distinct_rows
FROM tblclient t
UNION ALL
SELECT 'tblprovider' AS table_name, count(*) AS row_count,
       count(DISTINCT t) AS distinct_rows
FROM tblprovider t
