-- uses: advice_rows
SELECT * FROM advice_rows WHERE replace(code, ' ', '') <> ''
