WITH cells (table_name, column_name, value) AS (
    SELECT 'tbltransaction', * FROM (SELECT COLUMNS(*)::VARCHAR FROM tbltransaction)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'tbltransaction_detail', * FROM (SELECT COLUMNS(*)::VARCHAR FROM tbltransaction_detail)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'tblclaims', * FROM (SELECT COLUMNS(*)::VARCHAR FROM tblclaims)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'tblclaim_remittance_transaction_advice', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM tblclaim_remittance_transaction_advice)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'tbltransaction_dx', * FROM (SELECT COLUMNS(*)::VARCHAR FROM tbltransaction_dx)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'tbllabcompany', * FROM (SELECT COLUMNS(*)::VARCHAR FROM tbllabcompany)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'tblpayer', * FROM (SELECT COLUMNS(*)::VARCHAR FROM tblpayer)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'tblfinancialclass', * FROM (SELECT COLUMNS(*)::VARCHAR FROM tblfinancialclass)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'tblclient', * FROM (SELECT COLUMNS(*)::VARCHAR FROM tblclient)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'tblprovider', * FROM (SELECT COLUMNS(*)::VARCHAR FROM tblprovider)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
typed AS (
    SELECT *, column_name IN ('labtestidentifier', 'cpt', 'code', 'dxcode', 'longname', 'name',
                              'description', 'firstname', 'mi', 'lastname', 'suffix', 'degree')
                  AS is_text
    FROM cells
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count,
       if(is_text, count(*) FILTER (WHERE rtrim(value, ' ') = ''), NULL) AS blank_count,
       if(is_text, max(length(value)), NULL)::INT AS max_length
FROM typed
GROUP BY table_name, column_name, is_text
