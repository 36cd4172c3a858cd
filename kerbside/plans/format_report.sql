-- Display texts of the payment-method figures.
WITH per_method AS (
  SELECT payment_method, COUNT(*) AS n, COALESCE(SUM(total), 0) AS revenue
  FROM lake_transactions GROUP BY payment_method),
shares AS (
  SELECT *, SUM(n) OVER () AS all_rows FROM per_method),
rounded AS (
  SELECT *, (n * 10000) // all_rows AS q, (n * 10000) % all_rows AS r FROM shares)
SELECT upper(payment_method) AS method_text,
       format('{:,}', n) AS count_text,
       format('{:.2f}', (CASE WHEN 2 * r > all_rows OR (2 * r = all_rows AND q % 2 = 1) THEN q + 1 ELSE q END) / 100.0) || '%' AS share_text,
       '$' || format('{:,.2f}', CAST(revenue AS DOUBLE)) AS revenue_text
FROM rounded
