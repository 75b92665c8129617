-- Two names are one edit apart if they have the same text before and after a gap of at most one
-- character.
WITH names AS (SELECT client, count(*) AS n FROM enriched WHERE client <> '' GROUP BY client),
numbered AS (SELECT *, row_number() OVER (ORDER BY client) AS id FROM names),
gaps AS (
    SELECT id, cut, md5_number(left(client, cut) || substr(client, cut + 1 + width)) AS around
    FROM (SELECT id, client, unnest(range(length(client) + 1)) AS cut FROM numbered),
        (VALUES (0), (1)) widths (width)
    WHERE cut + width <= length(client)
),
pairs AS (
    SELECT DISTINCT a.id AS id_a, b.id AS id_b
    FROM gaps a JOIN gaps b ON a.cut = b.cut AND a.around = b.around AND a.id < b.id
)
SELECT a.client AS client_a, b.client AS client_b, a.n AS n_a, b.n AS n_b
FROM pairs JOIN numbered a ON a.id = id_a JOIN numbered b ON b.id = id_b
