WITH compared AS (
    SELECT *, row_number() OVER w AS turn, concat_ws(',',
        if(registered_on IS DISTINCT FROM lag(registered_on) OVER w, 'registered_on', NULL),
        if(insurer IS DISTINCT FROM lag(insurer) OVER w, 'insurer', NULL),
        if(policy_no IS DISTINCT FROM lag(policy_no) OVER w, 'policy_no', NULL),
        if(issued_on IS DISTINCT FROM lag(issued_on) OVER w, 'issued_on', NULL),
        if(advisor IS DISTINCT FROM lag(advisor) OVER w, 'advisor', NULL),
        if(client IS DISTINCT FROM lag(client) OVER w, 'client', NULL),
        if(net_premium IS DISTINCT FROM lag(net_premium) OVER w, 'net_premium', NULL),
        if(expenses IS DISTINCT FROM lag(expenses) OVER w, 'expenses', NULL),
        if(amount IS DISTINCT FROM lag(amount) OVER w, 'amount', NULL),
        if(payment_method IS DISTINCT FROM lag(payment_method) OVER w, 'payment_method', NULL)
    ) AS differing
    FROM messages WHERE numeric_id IS NOT NULL
    WINDOW w AS (PARTITION BY numeric_id ORDER BY sent_at NULLS FIRST, topic_partition, log_offset)
)
SELECT numeric_id AS income_id, row_number() OVER w AS version, registered_on, insurer, policy_no,
    issued_on, advisor, client, net_premium, expenses, amount, payment_method,
    sent_at AS valid_from, lead(sent_at) OVER w AS valid_to,
    lead(turn) OVER w IS NULL AS is_current, if(turn = 1, '', differing) AS changed
FROM compared WHERE turn = 1 OR differing <> ''
WINDOW w AS (PARTITION BY numeric_id ORDER BY turn)
