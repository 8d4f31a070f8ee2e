-- uses: charge_key
SELECT match_key, count(*) AS variants, sum(n)::BIGINT AS charges,
       min(lowest) AS first_charge_id, max(highest) AS last_charge_id
FROM (
    SELECT match_key, count(*) AS n, min(id) AS lowest, max(id) AS highest
    FROM tbltransaction JOIN charge_key ON id = charge_id
    GROUP BY match_key, lower(rtrim(labtestidentifier, ' ')), performinglabid, procedureid
)
GROUP BY match_key
HAVING variants > 1
