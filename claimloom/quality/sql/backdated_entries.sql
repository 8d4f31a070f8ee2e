-- uses: ledger_entries
SELECT *, (ledger_date - post_date::DATE)::INT AS days_back
FROM (
    SELECT entry_id, post_date,
           max(post_date::DATE) OVER (
               ORDER BY entry_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ledger_date
    FROM ledger_entries
)
WHERE days_back > 7
