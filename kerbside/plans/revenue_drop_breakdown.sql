WITH daily AS (SELECT CAST("at" AS DATE) AS date, COALESCE(SUM(total), 0) AS revenue FROM lake_transactions GROUP BY 1),
changes AS (SELECT date, LAG(date) OVER (ORDER BY date) AS previous_date, revenue - LAG(revenue) OVER (ORDER BY date) AS change FROM daily),
fall AS (SELECT * FROM changes WHERE change < 0 ORDER BY change, date LIMIT 1),
per_truck AS (
  SELECT truck_name, f.date, f.previous_date, f.change AS fall,
         COALESCE(SUM(total) FILTER (CAST("at" AS DATE) = f.date), 0) AS revenue,
         COALESCE(SUM(total) FILTER (CAST("at" AS DATE) = f.previous_date), 0) AS previous_revenue,
         COUNT(*) FILTER (CAST("at" AS DATE) = f.date) AS transactions,
         COUNT(*) FILTER (CAST("at" AS DATE) = f.previous_date) AS previous_transactions
  FROM lake_transactions, fall f WHERE CAST("at" AS DATE) IN (f.date, f.previous_date) GROUP BY ALL)
SELECT truck_name, date, previous_date, revenue, previous_revenue, transactions, previous_transactions,
       revenue - previous_revenue AS change, 100.0 * CAST(revenue - previous_revenue AS DOUBLE) / CAST(fall AS DOUBLE) AS share_pct
FROM per_truck
