-- Revenue per calendar date.
SELECT CAST("at" AS DATE) AS date, CAST(COALESCE(SUM(total), 0) AS DECIMAL(28,2)) AS revenue
  FROM lake_transactions GROUP BY 1
