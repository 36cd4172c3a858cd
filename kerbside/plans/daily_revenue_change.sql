-- Day-over-day revenue change.
WITH daily AS (
  SELECT CAST("at" AS DATE) AS date, CAST(COALESCE(SUM(total), 0) AS DECIMAL(28,2)) AS revenue
  FROM lake_transactions GROUP BY 1),
prev AS (
  SELECT date, revenue, LAG(date) OVER (ORDER BY date) AS previous_date,
         LAG(revenue) OVER (ORDER BY date) AS previous_revenue
  FROM daily)
SELECT date, revenue, previous_date, previous_revenue,
       CAST(revenue - previous_revenue AS DECIMAL(29,2)) AS change,
       CASE WHEN previous_revenue = 0 THEN NULL
            ELSE 100.0::DOUBLE * CAST(revenue - previous_revenue AS DOUBLE) / CAST(previous_revenue AS DOUBLE) END AS change_pct
FROM prev
