SELECT payment_method, count(*) AS n, round(sum(amount), 2) AS total,
    (20000 * count(*) + sum(count(*)) OVER ()) // (2 * sum(count(*)) OVER ()) / 100 AS pct
FROM enriched
GROUP BY payment_method
