WITH RECURSIVE folded AS (
    SELECT id, nullif(lower(rtrim(COLUMNS('^(code|firstname|lastname)$'), ' ')), '') AS "\0"
    FROM tblprovider
),
links AS (
    SELECT x.id AS a, y.id AS b FROM folded x JOIN folded y USING (code)
    UNION
    SELECT x.id, y.id FROM folded x JOIN folded y USING (firstname, lastname)
),
reach (provider_id, other) AS (
    SELECT id, id FROM tblprovider
    UNION
    SELECT b, other FROM reach JOIN links ON a = provider_id AND other < b
)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM (SELECT provider_id, min(other) AS cluster_id FROM reach GROUP BY provider_id)
