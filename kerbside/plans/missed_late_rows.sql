-- Cleaned source sales at or before the watermark whose id the lake never stored.
WITH cleaned AS (
  SELECT payment_method_id, truck_id, transaction_id,
         CAST(CAST(total AS DECIMAL(20,0)) * 0.01 AS DECIMAL(18,2)) AS total, "at",
         truck_name, truck_description, COALESCE(has_card_reader <> 0, false) AS has_card_reader,
         fsa_rating, COALESCE(payment_method, 'unknown') AS payment_method
  FROM (SELECT s.payment_method_id, s.truck_id, s.transaction_id, s.total, s."at",
         t.truck_name, t.truck_description, t.has_card_reader, t.fsa_rating, m.payment_method
  FROM truck_transactions s
  JOIN trucks t ON s.truck_id = t.truck_id
  JOIN payment_methods m ON s.payment_method_id = m.payment_method_id) joined
  WHERE "at" IS NOT NULL AND transaction_id IS NOT NULL),
w AS (SELECT MAX(make_timestamp(year, month, day, hour, 0, 0)) AS wm FROM lake_transactions),
ranked AS (
  SELECT c.*, ROW_NUMBER() OVER (PARTITION BY transaction_id
              ORDER BY "at", total IS NULL, total, truck_id, payment_method_id) AS rn
  FROM cleaned c, w WHERE c."at" <= w.wm)
SELECT transaction_id, truck_id, payment_method_id, total, "at"
FROM ranked WHERE rn = 1 AND transaction_id NOT IN (SELECT transaction_id FROM lake_transactions)
