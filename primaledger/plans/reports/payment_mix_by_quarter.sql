SELECT *, n / sum(n) OVER period AS row_share,
    total / nullif(round(sum(total) OVER period, 2), 0) AS amount_share
FROM (
    SELECT year, quarter, payment_method, count(*) AS n, round(sum(amount), 2) AS total
    FROM enriched
    GROUP BY year, quarter, payment_method
)
WINDOW period AS (PARTITION BY year, quarter)
