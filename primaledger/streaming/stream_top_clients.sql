SELECT row_number() OVER (ORDER BY total DESC, client) AS place, client, total::DOUBLE AS total
FROM (
    SELECT regexp_replace(client, '[^[:ascii:]ñÑáéíóúÁÉÍÓÚ]', '', 'g') AS client,
        sum(nullif(round(exact_amount, 2), 0)) AS total
    FROM messages
    GROUP BY 1
)
WHERE client <> '' AND total IS NOT NULL
QUALIFY place <= 10
