SELECT client, round(sum(amount), 2) AS total
FROM enriched
GROUP BY client
