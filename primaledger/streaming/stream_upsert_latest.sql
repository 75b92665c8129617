SELECT numeric_id AS income_id, registered_on, insurer, policy_no, issued_on, advisor, client,
    net_premium, expenses, amount, payment_method, sent_at, topic_partition, log_offset
FROM latest_messages
