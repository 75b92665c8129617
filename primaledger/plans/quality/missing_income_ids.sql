SELECT lag(income_id) OVER (ORDER BY income_id) + 1 AS first_missing, income_id - 1 AS last_missing
FROM (SELECT DISTINCT income_id FROM policy_income WHERE income_id IS NOT NULL)
QUALIFY first_missing <= last_missing
