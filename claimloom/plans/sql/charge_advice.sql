-- uses: ledger_entries
SELECT e.entry_id AS transaction_id, a.claimtransactionremittanceid AS remittance_id, a.code,
       e.post_date, e.type_id, e.charge_key,
       row_number() OVER (
           PARTITION BY e.match_key
           ORDER BY e.entry_id DESC, lower(rtrim(a.code, ' ')) DESC, a.sequence DESC NULLS LAST,
                    a.claimtransactionremittanceid DESC NULLS LAST, a.code DESC) AS seq
FROM tblclaim_remittance_transaction_advice a
JOIN ledger_entries e ON e.entry_id = a.transactiondetailid
WHERE rtrim(a.code, ' ') <> ''
