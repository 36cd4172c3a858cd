-- Min, max, mean, exact median and smallest mode of amounts per method.
WITH methods AS (
  SELECT DISTINCT payment_method FROM lake_transactions WHERE payment_method IS NOT NULL),
simple AS (
  SELECT payment_method, MIN(total) AS min_total, MAX(total) AS max_total,
         CAST(SUM(total) AS DOUBLE) / COUNT(total) AS mean_total,
         quantile_cont(CAST(total AS DOUBLE), 0.5) AS median_total
  FROM lake_transactions WHERE payment_method IS NOT NULL GROUP BY payment_method),
freq AS (
  SELECT payment_method, total, COUNT(*) AS n
  FROM lake_transactions WHERE payment_method IS NOT NULL AND total IS NOT NULL
  GROUP BY payment_method, total),
modes AS (
  SELECT payment_method, total AS mode_total FROM (
    SELECT payment_method, total,
           ROW_NUMBER() OVER (PARTITION BY payment_method ORDER BY n DESC, total ASC) AS rn
    FROM freq) WHERE rn = 1),
stats AS (
  SELECT m.payment_method, s.min_total, s.max_total, s.mean_total, s.median_total, o.mode_total
  FROM methods m LEFT JOIN simple s USING (payment_method) LEFT JOIN modes o USING (payment_method))
SELECT payment_method, min_total, max_total, mean_total, median_total, mode_total FROM stats
