-- Calendar date of each sale, as a date and as text.
SELECT transaction_id, "at", CAST("at" AS DATE) AS date, strftime("at", '%Y-%m-%d') AS date_text
FROM truck_transactions WHERE "at" IS NOT NULL
