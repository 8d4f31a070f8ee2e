-- uses: advice_rows
SELECT *, replace(code, ' ', '') AS listed_as FROM advice_rows
