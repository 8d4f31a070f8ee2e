-- uses: ledger_entries
WITH cohorts AS (
    SELECT id, date_trunc('month', servicedate)::DATE AS service_month,
           unnest(range(13))::INT AS months_after
    FROM tbltransaction
    WHERE servicedate IS NOT NULL
)
SELECT service_month, months_after,
       coalesce(sum(amount) FILTER (WHERE type_id = 1), 0) AS charged,
       coalesce(sum(-amount) FILTER (
           WHERE type_id = 3 AND post_date < service_month + to_months(months_after + 1)), 0)
           AS collected,
       collected::DOUBLE / nullif(charged, 0)::DOUBLE AS collected_share
FROM cohorts LEFT JOIN ledger_entries ON charge_id = id
GROUP BY service_month, months_after
