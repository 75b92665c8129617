SELECT hour_start, count(amount) AS n, round(sum(exact_amount), 2)::DOUBLE AS total,
    (sum(exact_amount) * 10000 / (count(amount) * 10000))::VARCHAR::DECIMAL(18, 2)::DOUBLE
        AS mean,
    round(min(exact_amount), 2)::DOUBLE AS minimum, round(max(exact_amount), 2)::DOUBLE AS maximum
FROM messages
GROUP BY hour_start
