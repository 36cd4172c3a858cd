-- Stored rows, one per id, and the source's rows of ids that are not stored.
WITH cleaned AS (
  SELECT s.transaction_id, s.payment_method_id, s.truck_id, CAST(CAST(s.total AS DECIMAL(20,0)) * 0.01 AS DECIMAL(18,2)) AS total, s."at",
         t.truck_name, t.truck_description, COALESCE(t.has_card_reader <> 0, false) AS has_card_reader, t.fsa_rating,
         COALESCE(m.payment_method, 'unknown') AS payment_method
  FROM truck_transactions s JOIN trucks t ON s.truck_id = t.truck_id JOIN payment_methods m ON s.payment_method_id = m.payment_method_id
  WHERE s."at" IS NOT NULL AND s.transaction_id IS NOT NULL),
both_sides AS (
  SELECT *, 0 AS side FROM (SELECT transaction_id, payment_method_id, truck_id, total, "at", truck_name, truck_description, has_card_reader, fsa_rating, payment_method FROM lake_transactions) l
  UNION ALL SELECT *, 1 FROM cleaned),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY transaction_id ORDER BY side, "at", total IS NULL, total, truck_id, payment_method_id,
                               truck_name NULLS FIRST, truck_description NULLS FIRST, has_card_reader NULLS FIRST, fsa_rating NULLS FIRST,
                               payment_method NULLS FIRST) AS rn
  FROM both_sides)
SELECT * EXCLUDE (side, rn), CAST(year("at") AS INTEGER) AS year, CAST(month("at") AS INTEGER) AS month, CAST(day("at") AS INTEGER) AS day, CAST(hour("at") AS INTEGER) AS hour
FROM ranked WHERE rn = 1
