-- Each id's distinct values per column on both sides; chr(1) stands for null.
WITH cleaned AS (
  SELECT s.transaction_id, s.payment_method_id, s.truck_id, CAST(CAST(s.total AS DECIMAL(20,0)) * 0.01 AS DECIMAL(18,2)) AS total, s."at",
         t.truck_name, t.truck_description, COALESCE(t.has_card_reader <> 0, false) AS has_card_reader, t.fsa_rating,
         COALESCE(m.payment_method, 'unknown') AS payment_method
  FROM truck_transactions s JOIN trucks t ON s.truck_id = t.truck_id JOIN payment_methods m ON s.payment_method_id = m.payment_method_id
  WHERE s."at" IS NOT NULL AND s.transaction_id IS NOT NULL),
source AS (
  SELECT transaction_id,
         list_sort(list_distinct(list(COALESCE(CAST("truck_id" AS VARCHAR), chr(1))))) AS "truck_id",
         list_sort(list_distinct(list(COALESCE(CAST("payment_method_id" AS VARCHAR), chr(1))))) AS "payment_method_id",
         list_sort(list_distinct(list(COALESCE(CAST("total" AS VARCHAR), chr(1))))) AS "total",
         list_sort(list_distinct(list(COALESCE(CAST("at" AS VARCHAR), chr(1))))) AS "at",
         list_sort(list_distinct(list(COALESCE(CAST("truck_name" AS VARCHAR), chr(1))))) AS "truck_name",
         list_sort(list_distinct(list(COALESCE(CAST("truck_description" AS VARCHAR), chr(1))))) AS "truck_description",
         list_sort(list_distinct(list(COALESCE(CAST("has_card_reader" AS VARCHAR), chr(1))))) AS "has_card_reader",
         list_sort(list_distinct(list(COALESCE(CAST("fsa_rating" AS VARCHAR), chr(1))))) AS "fsa_rating",
         list_sort(list_distinct(list(COALESCE(CAST("payment_method" AS VARCHAR), chr(1))))) AS "payment_method"
  FROM cleaned GROUP BY transaction_id),
lake AS (
  SELECT transaction_id,
         list_sort(list_distinct(list(COALESCE(CAST("truck_id" AS VARCHAR), chr(1))))) AS "truck_id",
         list_sort(list_distinct(list(COALESCE(CAST("payment_method_id" AS VARCHAR), chr(1))))) AS "payment_method_id",
         list_sort(list_distinct(list(COALESCE(CAST("total" AS VARCHAR), chr(1))))) AS "total",
         list_sort(list_distinct(list(COALESCE(CAST("at" AS VARCHAR), chr(1))))) AS "at",
         list_sort(list_distinct(list(COALESCE(CAST("truck_name" AS VARCHAR), chr(1))))) AS "truck_name",
         list_sort(list_distinct(list(COALESCE(CAST("truck_description" AS VARCHAR), chr(1))))) AS "truck_description",
         list_sort(list_distinct(list(COALESCE(CAST("has_card_reader" AS VARCHAR), chr(1))))) AS "has_card_reader",
         list_sort(list_distinct(list(COALESCE(CAST("fsa_rating" AS VARCHAR), chr(1))))) AS "fsa_rating",
         list_sort(list_distinct(list(COALESCE(CAST("payment_method" AS VARCHAR), chr(1))))) AS "payment_method"
  FROM lake_transactions GROUP BY transaction_id)
SELECT 'truck_id' AS column_name, COUNT(*) AS compared_ids, COUNT(*) FILTER (s."truck_id" <> l."truck_id") AS differing_ids, COUNT(*) FILTER (NOT list_has_any(s."truck_id", l."truck_id")) AS conflicting_ids FROM source s JOIN lake l USING (transaction_id)
UNION ALL SELECT 'payment_method_id' AS column_name, COUNT(*) AS compared_ids, COUNT(*) FILTER (s."payment_method_id" <> l."payment_method_id") AS differing_ids, COUNT(*) FILTER (NOT list_has_any(s."payment_method_id", l."payment_method_id")) AS conflicting_ids FROM source s JOIN lake l USING (transaction_id)
UNION ALL SELECT 'total' AS column_name, COUNT(*) AS compared_ids, COUNT(*) FILTER (s."total" <> l."total") AS differing_ids, COUNT(*) FILTER (NOT list_has_any(s."total", l."total")) AS conflicting_ids FROM source s JOIN lake l USING (transaction_id)
UNION ALL SELECT 'at' AS column_name, COUNT(*) AS compared_ids, COUNT(*) FILTER (s."at" <> l."at") AS differing_ids, COUNT(*) FILTER (NOT list_has_any(s."at", l."at")) AS conflicting_ids FROM source s JOIN lake l USING (transaction_id)
UNION ALL SELECT 'truck_name' AS column_name, COUNT(*) AS compared_ids, COUNT(*) FILTER (s."truck_name" <> l."truck_name") AS differing_ids, COUNT(*) FILTER (NOT list_has_any(s."truck_name", l."truck_name")) AS conflicting_ids FROM source s JOIN lake l USING (transaction_id)
UNION ALL SELECT 'truck_description' AS column_name, COUNT(*) AS compared_ids, COUNT(*) FILTER (s."truck_description" <> l."truck_description") AS differing_ids, COUNT(*) FILTER (NOT list_has_any(s."truck_description", l."truck_description")) AS conflicting_ids FROM source s JOIN lake l USING (transaction_id)
UNION ALL SELECT 'has_card_reader' AS column_name, COUNT(*) AS compared_ids, COUNT(*) FILTER (s."has_card_reader" <> l."has_card_reader") AS differing_ids, COUNT(*) FILTER (NOT list_has_any(s."has_card_reader", l."has_card_reader")) AS conflicting_ids FROM source s JOIN lake l USING (transaction_id)
UNION ALL SELECT 'fsa_rating' AS column_name, COUNT(*) AS compared_ids, COUNT(*) FILTER (s."fsa_rating" <> l."fsa_rating") AS differing_ids, COUNT(*) FILTER (NOT list_has_any(s."fsa_rating", l."fsa_rating")) AS conflicting_ids FROM source s JOIN lake l USING (transaction_id)
UNION ALL SELECT 'payment_method' AS column_name, COUNT(*) AS compared_ids, COUNT(*) FILTER (s."payment_method" <> l."payment_method") AS differing_ids, COUNT(*) FILTER (NOT list_has_any(s."payment_method", l."payment_method")) AS conflicting_ids FROM source s JOIN lake l USING (transaction_id)
