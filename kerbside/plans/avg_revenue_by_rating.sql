-- Mean amount per hygiene rating.
SELECT fsa_rating, CAST(SUM(total) AS DOUBLE) / COUNT(total) AS avg_revenue
FROM lake_transactions WHERE fsa_rating IS NOT NULL GROUP BY fsa_rating
