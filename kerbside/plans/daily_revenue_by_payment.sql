-- Revenue per calendar date and payment method.
SELECT CAST("at" AS DATE) AS date, payment_method, CAST(COALESCE(SUM(total), 0) AS DECIMAL(28,2)) AS revenue
FROM lake_transactions WHERE payment_method IS NOT NULL GROUP BY 1, 2
