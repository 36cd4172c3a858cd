-- Revenue and rows per weekday (1 = Monday) and hour of day.
SELECT CAST(isodow("at") AS INTEGER) AS weekday, CAST(hour("at") AS INTEGER) AS hour,
       CAST(COALESCE(SUM(total), 0) AS DECIMAL(28,2)) AS revenue, COUNT(*) AS transactions
FROM lake_transactions GROUP BY 1, 2
