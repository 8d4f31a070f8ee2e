-- uses: claims_extract
WITH sizes (view_name, size) AS (
    SELECT 'client_day', count(*) FROM claims_extract
    GROUP BY cpt_code, diagnosis_code, submitted_date::DATE, client_id
    UNION ALL
    SELECT 'day', count(*) FROM claims_extract
    GROUP BY cpt_code, diagnosis_code, submitted_date::DATE
    UNION ALL
    SELECT 'month', count(*) FROM claims_extract
    GROUP BY cpt_code, diagnosis_code, year(submitted_date), month(submitted_date)
    UNION ALL
    SELECT 'year', count(*) FROM claims_extract
    GROUP BY cpt_code, diagnosis_code, year(submitted_date)
)
SELECT view_name, count(size) AS group_count, count(*) FILTER (WHERE size = 1) AS unique_rows,
       sum(if(size < 5, size, 0))::BIGINT AS rows_below_5, coalesce(max(size), 0) AS largest_group
FROM (SELECT unnest(['client_day', 'day', 'month', 'year']) AS view_name)
LEFT JOIN sizes USING (view_name)
GROUP BY view_name
