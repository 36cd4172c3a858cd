-- Partition values of each sale time.
SELECT transaction_id, "at", CAST(year("at") AS INTEGER) AS year, CAST(month("at") AS INTEGER) AS month,
       CAST(day("at") AS INTEGER) AS day, CAST(hour("at") AS INTEGER) AS hour
FROM truck_transactions WHERE "at" IS NOT NULL
