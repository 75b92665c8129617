SELECT row_number() OVER (ORDER BY total DESC NULLS LAST, client NULLS FIRST) AS place,
    client, total
FROM (SELECT client, round(sum(amount), 2) AS total FROM enriched GROUP BY client)
QUALIFY place <= 10
