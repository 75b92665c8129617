SELECT client, count(*) AS n, client_repaired AS repaired, client_stripped AS stripped
FROM ledger_readings
WHERE client IS NOT NULL
GROUP BY client, client_repaired, client_stripped
