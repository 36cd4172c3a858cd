-- Trading days and mean daily revenue.
WITH daily AS (
  SELECT CAST("at" AS DATE) AS date, CAST(COALESCE(SUM(total), 0) AS DECIMAL(28,2)) AS revenue
  FROM lake_transactions GROUP BY 1)
SELECT COUNT(*) AS days, AVG(CAST(revenue AS DOUBLE)) AS avg_daily_revenue FROM daily
