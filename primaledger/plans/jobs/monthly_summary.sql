SELECT year, month, count(*) AS n, round(sum(amount), 2) AS total, total / count(amount) AS mean
FROM enriched
GROUP BY year, month
