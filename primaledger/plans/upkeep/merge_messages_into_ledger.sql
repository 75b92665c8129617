SELECT *, 'kept' AS action
FROM policy_income
ANTI JOIN latest_messages ON numeric_id = policy_income.income_id
UNION ALL
SELECT numeric_id, nullif(registered_on, ''), nullif(insurer, ''), nullif(policy_no, ''),
    nullif(issued_on, ''), nullif(advisor, ''), nullif(client, ''), net_premium, expenses, amount,
    nullif(payment_method, ''),
    if(numeric_id IN (SELECT income_id FROM policy_income), 'updated', 'inserted')
FROM latest_messages
