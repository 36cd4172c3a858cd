-- Card sales of trucks stored as having no card reader, per truck name.
SELECT truck_name, COUNT(*) AS card_sales, CAST(COALESCE(SUM(total), 0) AS DECIMAL(28,2)) AS revenue
FROM lake_transactions
WHERE truck_name IS NOT NULL AND payment_method = 'card' AND NOT has_card_reader
GROUP BY truck_name
