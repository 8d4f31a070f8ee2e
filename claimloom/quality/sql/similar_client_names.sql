-- Compares texts, since DuckDB's levenshtein counts bytes and not characters.
WITH names AS (
    SELECT lower(rtrim(name, ' ')) AS folded, count(*) AS clients
    FROM tblclient
    WHERE folded <> ''
    GROUP BY folded
),
holes AS (
    SELECT folded, left(folded, place) AS head, substr(folded, place + 2) AS tail
    FROM (SELECT folded, unnest(range(length(folded))) AS place FROM names)
),
pairs AS (
    SELECT x.folded AS name_a, y.folded AS name_b
    FROM holes x JOIN holes y ON x.head = y.head AND x.tail = y.tail AND x.folded < y.folded
    UNION
    SELECT least(x.folded, y.folded), greatest(x.folded, y.folded)
    FROM holes x JOIN names y ON x.head || x.tail = y.folded
)
SELECT name_a, name_b, a.clients AS clients_a, b.clients AS clients_b
FROM pairs JOIN names a ON a.folded = name_a JOIN names b ON b.folded = name_b
