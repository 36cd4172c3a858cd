-- Rows per payment method with rank.
WITH per_method AS (
  SELECT payment_method, COUNT(*) AS count
  FROM lake_transactions WHERE payment_method IS NOT NULL GROUP BY payment_method)
SELECT payment_method, count,
       CAST(ROW_NUMBER() OVER (ORDER BY count DESC, payment_method ASC) AS INTEGER) AS rank
FROM per_method
