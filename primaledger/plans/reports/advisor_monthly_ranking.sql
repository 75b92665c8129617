WITH ranked AS (
    SELECT year, month, advisor, count(*) AS n, round(sum(amount), 2) AS total,
        rank() OVER (PARTITION BY year, month ORDER BY count(*) DESC) AS place
    FROM enriched
    WHERE year IS NOT NULL AND advisor IS NOT NULL
    GROUP BY year, month, advisor
)
SELECT ranked.*, earlier.place AS previous_place
FROM ranked
LEFT JOIN ranked earlier
    ON earlier.advisor = ranked.advisor
    AND earlier.year * 12 + earlier.month = ranked.year * 12 + ranked.month - 1
