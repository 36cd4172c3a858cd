-- Revenue of the highest-earning truck name.
WITH per_truck AS (
  SELECT truck_name, CAST(COALESCE(SUM(total), 0) AS DECIMAL(28,2)) AS revenue
  FROM lake_transactions WHERE truck_name IS NOT NULL GROUP BY truck_name)
SELECT revenue FROM (SELECT MAX(revenue) AS revenue FROM per_truck) WHERE revenue IS NOT NULL
