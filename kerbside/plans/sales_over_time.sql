-- Revenue per date and method, plus each date's total.
SELECT CAST("at" AS DATE) AS date, payment_method, false AS is_total,
       CAST(COALESCE(SUM(total), 0) AS DECIMAL(28,2)) AS revenue
FROM lake_transactions WHERE payment_method IS NOT NULL GROUP BY 1, 2
UNION ALL
SELECT CAST("at" AS DATE), CAST(NULL AS VARCHAR), true, CAST(COALESCE(SUM(total), 0) AS DECIMAL(28,2))
FROM lake_transactions GROUP BY 1
