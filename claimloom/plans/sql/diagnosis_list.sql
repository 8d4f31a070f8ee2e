SELECT transactionid AS charge_id,
       left(string_agg(replace(replace(replace(dxcode, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'),
                       ';' ORDER BY sequence NULLS FIRST, dxcode)
                FILTER (WHERE transactionid IS NOT NULL), 1000) AS diagnosis_list
FROM tbltransaction_dx
GROUP BY transactionid
