-- uses: stated_advice_rows
SELECT entry_id, string_agg(listed, ';' ORDER BY sequence NULLS FIRST, listed) AS advice_list
FROM (
    SELECT *, replace(code, ' ', '') AS listed FROM stated_advice_rows
    QUALIFY row_number() OVER (PARTITION BY entry_id, listed ORDER BY sequence NULLS LAST) = 1
)
GROUP BY entry_id
