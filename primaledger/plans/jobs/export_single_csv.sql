SELECT income_id, registered_on, insurer, policy_no, issued_on, advisor, client,
    net_premium, expenses, amount, payment_method, year_month
FROM (
    SELECT * EXCLUDE (insurer, policy_no, advisor, client, payment_method),
        nullif(regexp_replace(
            COLUMNS('^(insurer|policy_no|advisor|client|payment_method)$'),
            '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS "\1"
    FROM basic
)
