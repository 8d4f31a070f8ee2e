WITH quarters AS (
    SELECT clientid AS client_id, date_trunc('quarter', servicedate)::DATE AS quarter_start,
           count(DISTINCT lower(rtrim(labtestidentifier, ' '))) AS ordered
    FROM tbltransaction
    WHERE clientid IS NOT NULL AND servicedate IS NOT NULL AND rtrim(labtestidentifier, ' ') <> ''
    GROUP BY ALL
),
calendar AS (
    SELECT client_id,
           unnest(generate_series(min(quarter_start), (SELECT max(quarter_start) FROM quarters),
                                  INTERVAL 3 MONTH))::DATE AS quarter_start
    FROM quarters
    GROUP BY client_id
)
SELECT client_id, quarter_start, coalesce(ordered, 0) AS order_count,
       lag(order_count) OVER (PARTITION BY client_id ORDER BY quarter_start) AS previous_count,
       coalesce(order_count < previous_count / 2, false) AS dropped
FROM calendar LEFT JOIN quarters USING (client_id, quarter_start)
