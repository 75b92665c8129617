SELECT hour_start, advisor, count(*) AS n,
    row_number() OVER (PARTITION BY hour_start ORDER BY count(*) DESC, advisor NULLS FIRST)
        AS place
FROM messages
GROUP BY hour_start, advisor
