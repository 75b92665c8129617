SELECT insurer, year,
    row_number() OVER (PARTITION BY insurer, year ORDER BY total DESC, client) AS place,
    client, n, total
FROM (
    SELECT insurer, year, client, count(*) AS n, round(sum(amount), 2) AS total
    FROM enriched
    WHERE year IS NOT NULL AND amount IS NOT NULL AND client <> ''
    GROUP BY insurer, year, client
)
QUALIFY place <= 10
