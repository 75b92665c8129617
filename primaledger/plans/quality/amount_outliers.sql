SELECT *,
    CASE WHEN amount < q1 - 3 * (q3 - q1) - 0.001 THEN 'low'
         WHEN amount > q3 + 3 * (q3 - q1) + 0.001 THEN 'high' END AS side
FROM (
    SELECT income_id, insurer, amount,
        quantile_cont(amount, 0.25) OVER (PARTITION BY insurer) AS q1,
        quantile_cont(amount, 0.75) OVER (PARTITION BY insurer) AS q3
    FROM enriched
    WHERE isfinite(amount)
)
WHERE side IS NOT NULL
