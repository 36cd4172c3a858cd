-- Stored rows outside the week, and the week's source sales whose ids aren't among them, one per id.
WITH cleaned AS (
  SELECT s.transaction_id, s.payment_method_id, s.truck_id, CAST(CAST(s.total AS DECIMAL(20,0)) * 0.01 AS DECIMAL(18,2)) AS total, s."at",
         t.truck_name, t.truck_description, COALESCE(t.has_card_reader <> 0, false) AS has_card_reader, t.fsa_rating,
         COALESCE(m.payment_method, 'unknown') AS payment_method
  FROM truck_transactions s JOIN trucks t ON s.truck_id = t.truck_id JOIN payment_methods m ON s.payment_method_id = m.payment_method_id
  WHERE s."at" IS NOT NULL AND s.transaction_id IS NOT NULL),
outside AS (
  SELECT * FROM lake_transactions
  WHERE NOT (make_timestamp(year, month, day, hour, 0, 0) >= TIMESTAMP '2024-02-19' AND make_timestamp(year, month, day, hour, 0, 0) < TIMESTAMP '2024-02-26')),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY transaction_id ORDER BY "at", total IS NULL, total, truck_id, payment_method_id) AS rn
  FROM cleaned
  WHERE "at" >= TIMESTAMP '2024-02-19' AND "at" < TIMESTAMP '2024-02-26' AND transaction_id NOT IN (SELECT transaction_id FROM outside))
SELECT transaction_id, payment_method_id, truck_id, total, "at", truck_name, truck_description, has_card_reader, fsa_rating, payment_method, year, month, day, hour
FROM outside
UNION ALL
SELECT transaction_id, payment_method_id, truck_id, total, "at", truck_name, truck_description, has_card_reader, fsa_rating, payment_method,
       CAST(year("at") AS INTEGER), CAST(month("at") AS INTEGER), CAST(day("at") AS INTEGER), CAST(hour("at") AS INTEGER)
FROM ranked WHERE rn = 1
