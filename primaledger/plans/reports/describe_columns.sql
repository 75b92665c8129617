WITH numeric_columns AS (
    SELECT income_id::DOUBLE AS income_id, net_premium, expenses, amount FROM basic
),
text_columns AS (
    SELECT insurer, policy_no, advisor, client, payment_method, year_month FROM basic
),
cells AS (
    SELECT column_name, cell AS number, cell AS plain_number, NULL::VARCHAR AS plain_text
    FROM numeric_columns UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT column_name,
        if(cell SIMILAR TO ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *',
           try_cast(cell AS DOUBLE), NULL),
        NULL, cell
    FROM text_columns UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(plain_number) + count(plain_text) AS n, avg(number) AS mean,
    if(count(number) > 1 AND NOT bool_and(isfinite(number)),
       'NaN'::DOUBLE, stddev_samp(number) FILTER (isfinite(number))) AS stddev,
    min(plain_number) AS min_number, max(plain_number) AS max_number,
    min(plain_text) AS min_text, max(plain_text) AS max_text
FROM cells
GROUP BY column_name
