SELECT topic_partition, log_offset, readable, ingested_at, income_id, registered_on, insurer,
    policy_no, issued_on, advisor, client, net_premium, expenses, amount, payment_method
FROM messages
