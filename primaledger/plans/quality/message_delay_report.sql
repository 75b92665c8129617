SELECT topic_partition, arrived_at::DATE AS arrival_day, count(*) AS n, count(sent_at) AS n_timed,
    count(*) FILTER (delay > 600) AS n_late,
    count(*) FILTER (sent_at < latest_so_far) AS n_out_of_order,
    median(delay) AS median_delay, max(delay) AS max_delay
FROM (
    SELECT *, (epoch_us(arrived_at) - epoch_us(sent_at)) / 1e6 AS delay,
        max(sent_at) OVER (PARTITION BY topic_partition ORDER BY log_offset) AS latest_so_far
    FROM messages
)
GROUP BY topic_partition, arrival_day
