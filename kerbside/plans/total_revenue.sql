-- Revenue over every stored row.
SELECT CAST(COALESCE(SUM(total), 0) AS DECIMAL(28,2)) AS revenue FROM lake_transactions
