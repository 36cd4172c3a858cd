-- Revenue per truck name, ranked by revenue then name.
WITH per_truck AS (
  SELECT truck_name, CAST(COALESCE(SUM(total), 0) AS DECIMAL(28,2)) AS revenue
  FROM lake_transactions WHERE truck_name IS NOT NULL GROUP BY truck_name)
SELECT truck_name, revenue,
       CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC, truck_name ASC) AS INTEGER) AS rank
FROM per_truck
