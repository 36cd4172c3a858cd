-- Headline figures in one row.
WITH per_truck AS (
  SELECT truck_name, CAST(COALESCE(SUM(total), 0) AS DECIMAL(28,2)) AS revenue
  FROM lake_transactions WHERE truck_name IS NOT NULL GROUP BY truck_name),
top AS (SELECT truck_name, revenue FROM per_truck ORDER BY revenue DESC, truck_name ASC LIMIT 1),
low AS (SELECT truck_name FROM per_truck ORDER BY revenue ASC, truck_name DESC LIMIT 1)
SELECT CAST(COALESCE((SELECT SUM(total) FROM lake_transactions), 0) AS DECIMAL(28,2)) AS total_revenue,
       (SELECT COUNT(*) FROM lake_transactions) AS transactions,
       (SELECT truck_name FROM top) AS top_truck,
       CAST((SELECT revenue FROM top) AS DECIMAL(28,2)) AS top_truck_revenue,
       (SELECT truck_name FROM low) AS lowest_truck
