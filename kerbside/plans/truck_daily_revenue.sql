-- Revenue and rows per truck name and date.
SELECT truck_name, CAST("at" AS DATE) AS date, CAST(COALESCE(SUM(total), 0) AS DECIMAL(28,2)) AS revenue,
       COUNT(*) AS transactions
FROM lake_transactions WHERE truck_name IS NOT NULL GROUP BY 1, 2
