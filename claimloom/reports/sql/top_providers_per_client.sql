-- uses: ledger_entries
SELECT *, row_number() OVER (
           PARTITION BY client_id ORDER BY cash DESC, charges DESC, provider_id)::INT AS position
FROM (
    SELECT t.clientid AS client_id, t.providerid AS provider_id, count(DISTINCT t.id) AS charges,
           coalesce(sum(-e.amount), 0) AS cash
    FROM tbltransaction t
    LEFT JOIN ledger_entries e ON e.charge_id = t.id AND e.type_id = 3
    WHERE t.clientid IS NOT NULL AND t.providerid IS NOT NULL
    GROUP BY t.clientid, t.providerid
)
QUALIFY position <= 3
