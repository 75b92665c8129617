SELECT hour_start, payment_method, count(*) AS n,
    row_number() OVER (PARTITION BY hour_start ORDER BY count(*) DESC, payment_method NULLS FIRST)
        AS place
FROM messages
GROUP BY hour_start, payment_method
