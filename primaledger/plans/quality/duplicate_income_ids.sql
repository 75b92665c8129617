-- A value is wrapped in a list so that null counts as a value of its own.
SELECT income_id, count(*) AS n,
    count(DISTINCT (registered_on, insurer, policy_no, issued_on, advisor, client,
                    net_premium, expenses, amount, payment_method)) AS n_versions,
    concat_ws(',',
        if(count(DISTINCT [registered_on]) > 1, 'registered_on', NULL),
        if(count(DISTINCT [insurer]) > 1, 'insurer', NULL),
        if(count(DISTINCT [policy_no]) > 1, 'policy_no', NULL),
        if(count(DISTINCT [issued_on]) > 1, 'issued_on', NULL),
        if(count(DISTINCT [advisor]) > 1, 'advisor', NULL),
        if(count(DISTINCT [client]) > 1, 'client', NULL),
        if(count(DISTINCT [net_premium]) > 1, 'net_premium', NULL),
        if(count(DISTINCT [expenses]) > 1, 'expenses', NULL),
        if(count(DISTINCT [amount]) > 1, 'amount', NULL),
        if(count(DISTINCT [payment_method]) > 1, 'payment_method', NULL)) AS differing
FROM policy_income
WHERE income_id IS NOT NULL
GROUP BY income_id
HAVING count(*) > 1
