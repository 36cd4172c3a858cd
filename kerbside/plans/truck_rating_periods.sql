-- Runs of equal ratings among each truck's rated sales, compared with the run before.
WITH flagged AS (
  SELECT truck_id, fsa_rating, "at", total,
         CASE WHEN fsa_rating <> LAG(fsa_rating) OVER (PARTITION BY truck_id ORDER BY "at", fsa_rating) THEN 1 ELSE 0 END AS changed
  FROM lake_transactions WHERE fsa_rating IS NOT NULL),
numbered AS (
  SELECT *, SUM(changed) OVER (PARTITION BY truck_id ORDER BY "at", fsa_rating) AS run FROM flagged),
periods AS (
  SELECT truck_id, run, fsa_rating, MIN("at") AS first_sale_at, MAX("at") AS last_sale_at,
         COUNT(DISTINCT CAST("at" AS DATE)) AS trading_days, CAST(COALESCE(SUM(total), 0) AS DECIMAL(28,2)) AS revenue
  FROM numbered GROUP BY truck_id, run, fsa_rating),
daily AS (SELECT *, CAST(revenue AS DOUBLE) / trading_days AS daily_revenue FROM periods),
earlier AS (
  SELECT *, LAG(fsa_rating) OVER (PARTITION BY truck_id ORDER BY run) AS previous_rating,
         LAG(daily_revenue) OVER (PARTITION BY truck_id ORDER BY run) AS before
  FROM daily)
SELECT truck_id, fsa_rating, first_sale_at, last_sale_at, trading_days, revenue, daily_revenue, previous_rating,
       CASE WHEN before <> 0 THEN 100.0::DOUBLE * (daily_revenue - before) / before END AS change_pct
FROM earlier
