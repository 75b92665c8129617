SELECT time_bucket(INTERVAL 15 MINUTES, sent_at) - to_minutes(lead) AS window_start, insurer,
    count(*) AS n, sum(amount) AS total
FROM (SELECT *, unnest([0, 15, 30, 45]) AS lead FROM messages)
WHERE arrived_at <= sent_at + INTERVAL 10 MINUTES
GROUP BY window_start, insurer
