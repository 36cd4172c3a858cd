-- Revenue per truck name and week starting Monday.
SELECT truck_name, CAST(date_trunc('week', "at") AS DATE) AS week_start,
       CAST(COALESCE(SUM(total), 0) AS DECIMAL(28,2)) AS revenue
FROM lake_transactions WHERE truck_name IS NOT NULL GROUP BY 1, 2
