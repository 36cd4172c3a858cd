-- Number of stored rows.
SELECT COUNT(*) AS transactions FROM lake_transactions
