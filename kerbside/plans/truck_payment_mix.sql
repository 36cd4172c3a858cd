SELECT truck_name, payment_method, COUNT(*) AS count,
       100.0 * COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY truck_name) AS share_pct
FROM lake_transactions WHERE truck_name IS NOT NULL GROUP BY truck_name, payment_method
