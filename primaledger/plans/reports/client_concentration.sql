SELECT client, total, row_number() OVER ranking AS place,
    total / sum(total) OVER () AS share,
    sum(total) OVER ranking / sum(total) OVER () AS cumulative_share
FROM (SELECT client, round(sum(amount), 2) AS total
      FROM enriched WHERE client <> '' GROUP BY client)
WHERE total > 0
WINDOW ranking AS (ORDER BY total DESC, client)
