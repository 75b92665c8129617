WITH dated AS (SELECT client, year, amount FROM enriched WHERE client <> '' AND year IS NOT NULL),
cohorts AS (
    SELECT client, min(year) AS cohort_year, count(*) OVER (PARTITION BY min(year)) AS cohort_size
    FROM dated
    GROUP BY client
)
SELECT cohort_year, year, count(DISTINCT client) AS n_clients,
    n_clients / cohort_size AS retention, round(sum(amount), 2) AS total
FROM dated JOIN cohorts USING (client)
GROUP BY cohort_year, cohort_size, year
