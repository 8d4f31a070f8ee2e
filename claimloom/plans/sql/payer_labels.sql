-- uses: payer_groups
SELECT payer_id,
       if(count(shown) OVER namesakes > 1,
          concat(min(shown) OVER namesakes, ' (', code, ')'), shown) AS payer,
       payer_group
FROM (SELECT id AS payer_id, code, coalesce(longname, name) AS shown FROM tblpayer)
JOIN payer_groups USING (payer_id)
WINDOW namesakes AS (PARTITION BY lower(rtrim(shown, ' ')))
