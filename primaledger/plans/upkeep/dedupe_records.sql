SELECT income_id, registered_on, insurer, policy_no, issued_on, advisor, client,
    net_premium, expenses, amount, payment_method
FROM ledger_readings
WHERE income_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY income_id
    ORDER BY registered_day DESC NULLS LAST, registered_on DESC NULLS LAST, insurer DESC NULLS LAST,
        policy_no DESC NULLS LAST, issued_on DESC NULLS LAST, advisor DESC NULLS LAST,
        client DESC NULLS LAST, net_premium DESC NULLS LAST, expenses DESC NULLS LAST,
        amount DESC NULLS LAST, payment_method DESC NULLS LAST) = 1
UNION ALL
SELECT DISTINCT * FROM policy_income WHERE income_id IS NULL
