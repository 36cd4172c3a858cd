-- Share of rows per payment method, in percent.
WITH per_method AS (
  SELECT payment_method, COUNT(*) AS count
  FROM lake_transactions WHERE payment_method IS NOT NULL GROUP BY payment_method)
SELECT payment_method, count, 100.0::DOUBLE * count / SUM(count) OVER () AS share_pct
FROM per_method
