-- uses: ledger_entries
SELECT last_payer AS payer_id,
       CASE WHEN age > 120 THEN '121+' WHEN age > 90 THEN '91-120' WHEN age > 60 THEN '61-90'
            WHEN age > 30 THEN '31-60' WHEN age <= 30 THEN '0-30' ELSE 'unknown' END AS bucket,
       count(*) AS charges, sum(owed) AS balance
FROM (
    SELECT DATE '2025-01-01' - service_date::DATE AS age, sum(amount) AS owed,
           first(payer_id ORDER BY entry_id DESC) FILTER (WHERE type_id = 1) AS last_payer
    FROM ledger_entries
    WHERE charge_id IS NOT NULL
    GROUP BY charge_id, service_date
)
WHERE owed > 0
GROUP BY ALL
