-- Mean amount per truck name.
SELECT truck_name, CAST(SUM(total) AS DOUBLE) / COUNT(total) AS avg_total
FROM lake_transactions WHERE truck_name IS NOT NULL GROUP BY truck_name
