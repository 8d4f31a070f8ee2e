-- uses: claim_answers
SELECT payer_id, day,
       count(*) FILTER (WHERE submitted_date::DATE = day) AS opened,
       count(*) FILTER (WHERE answered_at::DATE = day) AS closed,
       count(*) FILTER (WHERE submitted_date::DATE <= day
                          AND (answered_at IS NULL OR answered_at::DATE > day)) AS open_claims
FROM (
    SELECT *, unnest(generate_series(DATE '2023-01-01', DATE '2024-12-31', INTERVAL 1 DAY))::DATE
                  AS day
    FROM claim_answers
)
GROUP BY ALL
