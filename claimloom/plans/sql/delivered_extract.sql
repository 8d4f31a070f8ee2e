-- The extract as it is read back from CSV, where an empty field is null.
-- uses: claims_extract
SELECT * REPLACE (nullif(cpt_code, '') AS cpt_code, nullif(diagnosis_code, '') AS diagnosis_code,
                  nullif(payer, '') AS payer, nullif(payer_group, '') AS payer_group,
                  nullif(client, '') AS client, nullif(provider, '') AS provider)
FROM claims_extract
