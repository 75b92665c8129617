-- Spells out every covered day of every premium.
WITH covered_days AS (
    SELECT *, (issued_on + INTERVAL 1 YEAR)::DATE - issued_on AS term_days,
        unnest(range(term_days))::INTEGER AS days_in
    FROM premiums WHERE issued_on IS NOT NULL
)
SELECT insurer,
    year(issued_on + days_in)::INTEGER AS year,
    month(issued_on + days_in)::INTEGER AS month,
    fsum(if(days_in = 0, net_premium, 0)) AS written,
    fsum(net_premium / term_days) AS earned,
    fsum(if(issued_on + days_in = last_day(issued_on + days_in),
            net_premium * (term_days - days_in - 1) / term_days, 0)) AS unearned
FROM covered_days
GROUP BY ALL
