-- Frequent sets are grown by one greater procedure at a time.
WITH RECURSIVE items AS (
    SELECT DISTINCT lower(rtrim(labtestidentifier, ' ')) AS lab_order, procedureid
    FROM tbltransaction
    WHERE lab_order <> '' AND procedureid IS NOT NULL
),
everything AS (SELECT count(DISTINCT lab_order) AS n FROM items),
held (lab_order, procedure_ids) AS (
    SELECT lab_order, [procedureid] FROM items
    UNION ALL
    SELECT lab_order, list_append(procedure_ids, procedureid) AS grown
    FROM held JOIN items USING (lab_order)
    WHERE procedureid > procedure_ids[-1]
    QUALIFY count(*) OVER (PARTITION BY grown) >= (SELECT greatest(3, n / 200) FROM everything)
)
SELECT procedure_ids, len(procedure_ids)::INT AS set_size, count(*) AS order_count,
       count(*) / (SELECT n FROM everything) AS support
FROM held
WHERE set_size > 1
GROUP BY procedure_ids
