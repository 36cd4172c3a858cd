SELECT 'truck' AS dimension, truck_id AS missing_id, COUNT(*) AS rows, COUNT(DISTINCT transaction_id) AS transactions,
       CAST(COALESCE(SUM(total), 0) * 0.01 AS DECIMAL(28,2)) AS amount
FROM truck_transactions s WHERE NOT EXISTS (SELECT 1 FROM trucks t WHERE t.truck_id = s.truck_id) GROUP BY truck_id
UNION ALL
SELECT 'payment_method', payment_method_id, COUNT(*), COUNT(DISTINCT transaction_id), CAST(COALESCE(SUM(total), 0) * 0.01 AS DECIMAL(28,2))
FROM truck_transactions s WHERE NOT EXISTS (SELECT 1 FROM payment_methods m WHERE m.payment_method_id = s.payment_method_id)
GROUP BY payment_method_id
