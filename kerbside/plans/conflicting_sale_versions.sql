-- Versions are distinct rows: DISTINCT treats nulls as equal.
WITH cleaned AS (
  SELECT s.transaction_id, s.truck_id, s.payment_method_id, CAST(CAST(s.total AS DECIMAL(20,0)) * 0.01 AS DECIMAL(18,2)) AS total, s."at"
  FROM truck_transactions s JOIN trucks USING (truck_id) JOIN payment_methods USING (payment_method_id)
  WHERE s."at" IS NOT NULL AND s.transaction_id IS NOT NULL),
versions AS (SELECT transaction_id, COUNT(*) AS versions FROM (SELECT DISTINCT * FROM cleaned) v GROUP BY transaction_id)
SELECT transaction_id, COUNT(*) AS rows, ANY_VALUE(versions) AS versions, MIN(total) AS min_total, MAX(total) AS max_total
FROM cleaned JOIN versions USING (transaction_id) WHERE versions > 1 GROUP BY transaction_id
