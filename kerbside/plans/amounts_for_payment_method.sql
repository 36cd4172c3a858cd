-- Amounts paid by card.
SELECT transaction_id, total FROM lake_transactions WHERE payment_method = 'card'
