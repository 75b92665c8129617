SELECT year(registered_on)::INTEGER AS year, month(registered_on)::INTEGER AS month,
    count(*) AS n, round(sum(amount), 2) AS total, total / count(amount) AS mean
FROM (
    SELECT registered_on, amount FROM enriched
    UNION ALL
    SELECT registered_padded, amount_rounded FROM delivery
)
GROUP BY year(registered_on), month(registered_on)
