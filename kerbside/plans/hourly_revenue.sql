-- Revenue per hour of day.
SELECT CAST(hour("at") AS INTEGER) AS hour, CAST(COALESCE(SUM(total), 0) AS DECIMAL(28,2)) AS revenue
FROM lake_transactions GROUP BY 1
