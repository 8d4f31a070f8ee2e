-- uses: ledger_entries
SELECT charge_id,
       contains(written, '3') AND NOT contains(written, '5') AS by_digits,
       list_contains(codes, 3) AND NOT list_contains(codes, 5) AS by_codes,
       array_to_string(
           [c FOR c IN list_sort(codes) IF regexp_full_match(c::VARCHAR, '[35].|.[35]')], ';')
           AS odd_types
FROM (
    SELECT charge_id, string_agg(written_type) AS written, list(DISTINCT type_id) AS codes
    FROM ledger_entries
    WHERE charge_id IS NOT NULL AND type_id IS NOT NULL
    GROUP BY charge_id
)
WHERE by_digits <> by_codes
