-- uses: charge_key, ledger_entries
SELECT id AS charge_id, clientid AS client_id, min(servicedate) OVER same AS first_served,
       (first_served::DATE + 365 - DATE '2025-01-01')::INT AS days_left
FROM (
    SELECT t.*, if(rtrim(labtestidentifier, ' ') <> '', 'key ' || match_key, 'id ' || id) AS unit,
           EXISTS (SELECT 1 FROM ledger_entries e
                   WHERE e.charge_id = t.id
                     AND (claim_id IS NOT NULL OR type_id IN (3, 5))) AS claimed
    FROM tbltransaction t JOIN charge_key k ON k.charge_id = t.id
)
WINDOW same AS (PARTITION BY unit)
QUALIFY id = max(id) OVER same AND NOT bool_or(claimed) OVER same
