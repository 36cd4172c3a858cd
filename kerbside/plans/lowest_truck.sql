-- Lowest-earning truck name that sold anything; ties go to the last name.
WITH per_truck AS (
  SELECT truck_name, CAST(COALESCE(SUM(total), 0) AS DECIMAL(28,2)) AS revenue
  FROM lake_transactions WHERE truck_name IS NOT NULL GROUP BY truck_name)
SELECT truck_name FROM per_truck ORDER BY revenue ASC, truck_name DESC LIMIT 1
