SELECT (4 - grouping(insurer) - grouping(year) - grouping(quarter) - grouping(month))::INTEGER
        AS depth,
    insurer, year, quarter, month,
    count(*) AS n, round(sum(amount), 2) AS total, total / count(amount) AS mean
FROM enriched
GROUP BY ROLLUP (insurer, year, quarter, month)
