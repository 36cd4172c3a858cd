-- Distinct payment methods.
SELECT DISTINCT payment_method FROM lake_transactions WHERE payment_method IS NOT NULL
