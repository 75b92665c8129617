SELECT income_id, registered_on, insurer, policy_no, issued_on, advisor, client,
    net_premium, expenses, amount, payment_method
FROM messages
EXCEPT
SELECT NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
