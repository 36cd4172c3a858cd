-- Truck names below half the mean revenue per name.
WITH per_truck AS (
  SELECT truck_name, CAST(COALESCE(SUM(total), 0) AS DECIMAL(28,2)) AS revenue
  FROM lake_transactions WHERE truck_name IS NOT NULL GROUP BY truck_name),
fleet AS (SELECT AVG(CAST(revenue AS DOUBLE)) AS fleet_mean_revenue FROM per_truck)
SELECT truck_name, revenue, fleet_mean_revenue,
       CASE WHEN fleet_mean_revenue = 0 THEN NULL ELSE CAST(revenue AS DOUBLE) / fleet_mean_revenue END AS ratio
FROM per_truck, fleet
WHERE CAST(revenue AS DOUBLE) < 0.5 * fleet_mean_revenue
