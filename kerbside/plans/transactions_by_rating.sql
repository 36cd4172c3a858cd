-- Rows per hygiene rating.
SELECT fsa_rating, COUNT(*) AS order_count
FROM lake_transactions WHERE fsa_rating IS NOT NULL GROUP BY fsa_rating
