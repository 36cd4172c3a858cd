-- Revenue and rows per day, week, month and year.
SELECT 'day' AS grain, CAST("at" AS DATE) AS period_start,
       CAST(COALESCE(SUM(total), 0) AS DECIMAL(28,2)) AS revenue, COUNT(*) AS transactions
FROM lake_transactions GROUP BY 2
UNION ALL
SELECT 'week', CAST(date_trunc('week', "at") AS DATE), CAST(COALESCE(SUM(total), 0) AS DECIMAL(28,2)), COUNT(*)
FROM lake_transactions GROUP BY 2
UNION ALL
SELECT 'month', CAST(date_trunc('month', "at") AS DATE), CAST(COALESCE(SUM(total), 0) AS DECIMAL(28,2)), COUNT(*)
FROM lake_transactions GROUP BY 2
UNION ALL
SELECT 'year', CAST(date_trunc('year', "at") AS DATE), CAST(COALESCE(SUM(total), 0) AS DECIMAL(28,2)), COUNT(*)
FROM lake_transactions GROUP BY 2
