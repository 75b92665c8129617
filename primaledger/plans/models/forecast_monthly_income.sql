-- The common slope is the regression of the totals on time, both taken from their month's mean.
WITH active AS (
    SELECT insurer, (year - 2019) * 12 + month - 1 AS t, sum(amount) AS total
    FROM enriched
    WHERE year BETWEEN 2019 AND 2024 AND isfinite(amount)
    GROUP BY ALL
),
history AS (
    SELECT grid.insurer, grid.t, coalesce(total, 0) AS y,
        avg(grid.t) OVER same_month AS mean_t, avg(coalesce(total, 0)) OVER same_month AS mean_y
    FROM (SELECT insurer, unnest(range(72)) AS t
          FROM active GROUP BY insurer HAVING count(*) >= 12) grid
    LEFT JOIN active ON active.insurer IS NOT DISTINCT FROM grid.insurer AND active.t = grid.t
    WINDOW same_month AS (PARTITION BY grid.insurer, grid.t % 12)
),
fitted AS (
    SELECT *, regr_slope(y - mean_y, t - mean_t) OVER (PARTITION BY insurer) AS slope FROM history
)
SELECT insurer, 2025 AS year, (t + 1)::INTEGER AS month,
    mean_y + slope * (72 + t - mean_t) AS forecast, slope
FROM fitted
WHERE t < 12
