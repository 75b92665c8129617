SELECT payment_method, sum(amount) AS total
FROM basic
GROUP BY payment_method
