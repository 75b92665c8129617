SELECT advisor, count(*) AS n, count(days_to_register) AS n_measured,
    count(*) FILTER (days_to_register < 0) AS n_negative,
    avg(days_to_register) AS mean_days,
    quantile_cont(days_to_register::DOUBLE, 0.5) AS median_days,
    quantile_cont(days_to_register::DOUBLE, 0.9) AS p90_days,
    max(days_to_register) AS max_days
FROM enriched
GROUP BY advisor
