-- uses: provider_names
SELECT provider_id, name,
       if(count(*) OVER namesakes > 1,
          concat(min(name) OVER namesakes, ' (', code, ')'), name) AS provider
FROM provider_names
WINDOW namesakes AS (PARTITION BY lower(name))
