-- uses: ledger_entries
SELECT charge_id, string_agg(written_type, ';' ORDER BY type_id) AS type_list
FROM ledger_entries
GROUP BY charge_id
HAVING contains(type_list, '3') AND NOT contains(type_list, '5')
