-- uses: diagnosis_rows
SELECT *, CASE WHEN code LIKE ';%' THEN 'empty_first' WHEN code LIKE '%;%' THEN 'several'
               ELSE 'single' END AS shape
FROM diagnosis_rows
WHERE code IS NOT NULL
