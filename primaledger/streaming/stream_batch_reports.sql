SELECT 'payment_method' AS report, payment_method AS group_key, count(*) AS n,
    NULL::DOUBLE AS total, NULL::DOUBLE AS mean, NULL::DOUBLE AS minimum, NULL::DOUBLE AS maximum
FROM messages GROUP BY payment_method
UNION ALL
SELECT 'advisor', advisor, count(*), NULL, NULL, NULL, NULL FROM messages GROUP BY advisor
UNION ALL
SELECT 'insurer', insurer, count(*), sum(exact_amount)::DOUBLE,
    (sum(exact_amount) * 10000 / (count(amount) * 10000))::VARCHAR::DECIMAL(18, 2)::DOUBLE,
    NULL, NULL
FROM messages GROUP BY insurer
UNION ALL
SELECT 'amount', NULL, count(amount), round(sum(exact_amount), 2)::DOUBLE,
    (sum(exact_amount) * 10000 / (count(amount) * 10000))::VARCHAR::DECIMAL(18, 2)::DOUBLE,
    round(min(exact_amount), 2)::DOUBLE, round(max(exact_amount), 2)::DOUBLE
FROM messages
