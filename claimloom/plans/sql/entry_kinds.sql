SELECT id AS entry_id, type AS type_id,
       CASE WHEN type = 1 THEN 'bill' WHEN type = 5 THEN 'remittance'
            WHEN type = 3 AND amount <> 0 THEN if(amount < 0, 'payment', 'reversal')
            WHEN regexp_full_match(type::VARCHAR, '[35].?|.[35]') THEN 'ambiguous'
            ELSE 'other' END AS kind
FROM tbltransaction_detail
