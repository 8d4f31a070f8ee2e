-- uses: ledger_entries
SELECT entry_id, copies,
       concat_ws(';',
           if(charge_id IS NULL, 'no_charge', NULL),
           if(claim_id IS NOT NULL AND NOT has_claim, 'unknown_claim', NULL),
           if(type_id IS NULL, 'null_type', NULL),
           if(amount IS NULL, 'null_amount', NULL),
           if(post_date IS NULL, 'null_postdate', NULL),
           if(post_date::DATE < service_date::DATE, 'before_service', NULL),
           if(type_id IN (3, 5) AND post_date::DATE < submitted_date::DATE,
              'before_submission', NULL)
       ) AS reasons
FROM ledger_entries
JOIN (SELECT id AS entry_id, count(*) AS copies FROM tbltransaction_detail GROUP BY id)
    USING (entry_id)
WHERE reasons <> ''
