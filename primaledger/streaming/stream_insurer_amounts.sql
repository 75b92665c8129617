SELECT hour_start, insurer, count(*) AS n, sum(exact_amount)::DOUBLE AS total,
    (sum(exact_amount) * 10000 / (count(amount) * 10000))::VARCHAR::DECIMAL(18, 2)::DOUBLE
        AS mean,
    row_number() OVER (
        PARTITION BY hour_start
        ORDER BY round(sum(exact_amount), 4) DESC NULLS LAST, insurer NULLS FIRST) AS place
FROM messages
GROUP BY hour_start, insurer
