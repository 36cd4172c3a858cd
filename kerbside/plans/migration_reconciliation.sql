-- Source against lake, day by day, up to the end of the newest stored hour.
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
src AS (
  SELECT c.* FROM cleaned c, w WHERE w.wm IS NULL OR c."at" < w.wm + INTERVAL 1 HOUR),
lk AS (
  SELECT l.* FROM lake_transactions l, w WHERE w.wm IS NULL OR l."at" < w.wm + INTERVAL 1 HOUR),
stored_ids AS (SELECT DISTINCT transaction_id FROM lake_transactions),
s AS (
  SELECT CAST("at" AS DATE) AS date, COUNT(*) AS source_rows, COUNT(DISTINCT transaction_id) AS source_ids,
         COUNT(DISTINCT CASE WHEN transaction_id NOT IN (SELECT transaction_id FROM stored_ids) THEN transaction_id END) AS missing_ids
  FROM src GROUP BY 1),
l AS (
  SELECT CAST("at" AS DATE) AS date, COUNT(*) AS lake_rows, COUNT(DISTINCT transaction_id) AS lake_ids
  FROM lk GROUP BY 1)
SELECT COALESCE(s.date, l.date) AS date,
       COALESCE(source_rows, 0) AS source_rows, COALESCE(source_ids, 0) AS source_ids,
       COALESCE(lake_rows, 0) AS lake_rows, COALESCE(lake_ids, 0) AS lake_ids,
       COALESCE(missing_ids, 0) AS missing_ids,
       COALESCE(lake_rows, 0) - COALESCE(lake_ids, 0) AS repeat_rows
FROM s FULL OUTER JOIN l ON s.date = l.date
