SELECT topic_partition, log_offset, arrived_at,
    CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty'
         WHEN NOT readable THEN 'unreadable'
         WHEN numeric_id IS NULL THEN 'bad_id'
         WHEN amount IS NULL THEN 'bad_amount' END AS reason,
    payload
FROM messages
WHERE reason IS NOT NULL
