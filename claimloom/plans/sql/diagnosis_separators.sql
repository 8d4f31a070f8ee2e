-- uses: diagnosis_rows
SELECT *, strpos(code, ';')::INT AS separator_at FROM diagnosis_rows
