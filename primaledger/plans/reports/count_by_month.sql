SELECT year_month, count(*) AS n, row_number() OVER (ORDER BY year_month NULLS FIRST) AS place
FROM basic
GROUP BY year_month
