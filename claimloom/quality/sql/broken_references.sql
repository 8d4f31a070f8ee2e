WITH pointers (table_name, column_name, target, found) AS (
    SELECT 'tbltransaction_detail', 'transactionid', transactionid,
           transactionid IN (SELECT id FROM tbltransaction)
    FROM tbltransaction_detail
    UNION ALL
    SELECT 'tbltransaction_detail', 'claimid', claimid,
           claimid IN (SELECT id FROM tblclaims)
    FROM tbltransaction_detail
    UNION ALL
    SELECT 'tbltransaction', 'performinglabid', performinglabid,
           performinglabid IN (SELECT id FROM tbllabcompany)
    FROM tbltransaction
    UNION ALL
    SELECT 'tbltransaction', 'clientid', clientid,
           clientid IN (SELECT id FROM tblclient)
    FROM tbltransaction
    UNION ALL
    SELECT 'tbltransaction', 'providerid', providerid,
           providerid IN (SELECT id FROM tblprovider)
    FROM tbltransaction
    UNION ALL
    SELECT 'tblclaims', 'payerid', payerid,
           payerid IN (SELECT id FROM tblpayer)
    FROM tblclaims
    UNION ALL
    SELECT 'tblpayer', 'financialclassid', financialclassid,
           financialclassid IN (SELECT id FROM tblfinancialclass)
    FROM tblpayer
    UNION ALL
    SELECT 'tblclaim_remittance_transaction_advice', 'transactiondetailid', transactiondetailid,
           transactiondetailid IN (SELECT id FROM tbltransaction_detail)
    FROM tblclaim_remittance_transaction_advice
    UNION ALL
    SELECT 'tbltransaction_dx', 'transactionid', transactionid,
           transactionid IN (SELECT id FROM tbltransaction)
    FROM tbltransaction_dx
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(target) AS null_rows,
       count(target) FILTER (WHERE NOT found) AS dangling_rows,
       count(DISTINCT target) FILTER (WHERE NOT found) AS dangling_ids
FROM pointers
GROUP BY ALL
