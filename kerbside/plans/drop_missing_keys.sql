-- Source sales with a sale time and an id.
SELECT * FROM truck_transactions WHERE "at" IS NOT NULL AND transaction_id IS NOT NULL
