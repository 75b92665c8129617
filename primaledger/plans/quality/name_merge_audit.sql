SELECT column_name, cleaned, count(*) AS n_spellings, sum(n_rows)::BIGINT AS n,
    first(spelling ORDER BY n_rows DESC, spelling) AS commonest
FROM (
    SELECT 'client', client, client_stripped, count(*) FROM ledger_readings GROUP BY ALL
    UNION ALL
    SELECT 'insurer', insurer, insurer_stripped, count(*) FROM ledger_readings GROUP BY ALL
) spellings (column_name, spelling, cleaned, n_rows)
WHERE spelling IS NOT NULL
GROUP BY column_name, cleaned
HAVING count(*) > 1
