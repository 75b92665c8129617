SELECT advisor, column_name,
    count(padded) AS n_padded,
    count(flexible) - count(padded) AS n_unpadded,
    count(*) FILTER (coalesce(cell, '') = '') AS n_missing,
    count(*) FILTER (cell <> '' AND flexible IS NULL) AS n_invalid
FROM (
    SELECT advisor, 'registered_on', registered_on, registered_day, registered_padded
    FROM ledger_readings
    UNION ALL
    SELECT advisor, 'issued_on', issued_on, issued_day, issued_padded FROM ledger_readings
) dates (advisor, column_name, cell, flexible, padded)
GROUP BY advisor, column_name
