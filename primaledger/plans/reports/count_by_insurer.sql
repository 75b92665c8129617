SELECT insurer, count(*) AS n,
    row_number() OVER (ORDER BY count(*) DESC, insurer NULLS FIRST) AS place
FROM policy_income
GROUP BY insurer
