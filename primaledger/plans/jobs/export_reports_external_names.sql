WITH lines AS (
    SELECT 'payment_share' AS report, payment_method AS group_key,
        ['Cantidad', 'Monto_Total', 'Porcentaje'] AS headings,
        [count(*), round(sum(amount), 2),
         (20000 * count(*) + sum(count(*)) OVER ()) // (2 * sum(count(*)) OVER ()) / 100] AS cells
    FROM enriched GROUP BY payment_method
    UNION ALL
    SELECT 'payment_method', payment_method, ['count'], [count(*)]
    FROM messages GROUP BY payment_method
    UNION ALL
    SELECT 'advisor', advisor, ['Cantidad_Polizas'], [count(*)] FROM messages GROUP BY advisor
    UNION ALL
    SELECT 'insurer', insurer, ['Cantidad_Polizas', 'Monto_Total', 'Promedio_Monto'],
        [count(*), sum(exact_amount)::DOUBLE,
         (sum(exact_amount) * 10000 / (count(amount) * 10000))::VARCHAR::DECIMAL(18, 2)::DOUBLE]
    FROM messages GROUP BY insurer
    UNION ALL
    SELECT 'amount', NULL, ['Total_Polizas', 'Suma_Total', 'Promedio', 'Minimo', 'Maximo'],
        [count(amount), round(sum(exact_amount), 2)::DOUBLE,
         (sum(exact_amount) * 10000 / (count(amount) * 10000))::VARCHAR::DECIMAL(18, 2)::DOUBLE,
         round(min(exact_amount), 2)::DOUBLE, round(max(exact_amount), 2)::DOUBLE]
    FROM messages
)
SELECT report, group_key, unnest(headings) AS heading,
    (generate_subscripts(headings, 1) + if(report = 'amount', 0, 1))::INTEGER AS position,
    unnest(cells)::DOUBLE AS value
FROM lines
