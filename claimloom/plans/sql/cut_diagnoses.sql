-- uses: diagnosis_rows
SELECT charge_id, code, sequence, regexp_extract(escaped, '^[^;]*') AS kept,
       regexp_replace(escaped, '^[^;]*', '') AS lost
FROM (SELECT *, replace(replace(replace(code, '&', '&amp;'), '<', '&lt;'), '>', '&gt;') AS escaped
      FROM diagnosis_rows)
