-- uses: provider_names
SELECT lower(name) AS folded_name, count(*) AS namesakes, min(name) AS spelling
FROM provider_names
GROUP BY folded_name
