SELECT insurer, year_month, count(*) AS n, count(*) - count(amount) AS n_without_amount,
    sum(net_premium) AS premium_total, sum(expenses) AS expenses_total,
    sum(amount) AS amount_total,
    if(abs(premium_total) >= 0.005, expenses_total / premium_total, NULL) AS expense_ratio
FROM basic
GROUP BY insurer, year_month
