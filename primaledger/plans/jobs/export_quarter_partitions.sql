SELECT quarter, year, count(*) AS n, round(sum(amount), 2) AS total,
    min(registered_on) AS first_day, max(registered_on) AS last_day
FROM enriched
GROUP BY quarter, year
