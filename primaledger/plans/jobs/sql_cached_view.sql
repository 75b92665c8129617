SELECT advisor, quarter, count(*) AS n, count(DISTINCT client) AS n_clients,
    round(sum(amount), 2) AS total, avg(days_to_register) AS mean_days
FROM enriched
GROUP BY advisor, quarter
