WITH months AS (
    SELECT insurer, year, month, year * 12 + month AS t, round(sum(amount), 2) AS total
    FROM enriched
    WHERE year IS NOT NULL
    GROUP BY insurer, year, month
)
SELECT m.insurer, m.year, m.month, m.total,
    m.total / nullif(last_month.total, 0) AS month_ratio,
    m.total / nullif(last_year.total, 0) AS year_ratio,
    round(sum(m.total) OVER (PARTITION BY m.insurer, m.year ORDER BY m.month), 2) AS year_to_date
FROM months m
LEFT JOIN months last_month
    ON last_month.insurer IS NOT DISTINCT FROM m.insurer AND last_month.t = m.t - 1
LEFT JOIN months last_year
    ON last_year.insurer IS NOT DISTINCT FROM m.insurer AND last_year.t = m.t - 12
