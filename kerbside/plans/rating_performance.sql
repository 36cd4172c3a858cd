-- Mean amount and priced sales per hygiene rating.
SELECT fsa_rating, CAST(SUM(total) AS DOUBLE) / COUNT(total) AS avg_revenue, COUNT(total) AS order_count
FROM lake_transactions WHERE fsa_rating IS NOT NULL GROUP BY fsa_rating
