-- Landed lines with a problem and the first reason.
WITH nulled AS (
  SELECT file_name, line_no, landed_at,
         CASE WHEN "payment_method_id" IN ('', 'NA', 'N/A', 'NULL', 'None') THEN NULL ELSE "payment_method_id" END AS "payment_method_id",
         CASE WHEN "truck_id" IN ('', 'NA', 'N/A', 'NULL', 'None') THEN NULL ELSE "truck_id" END AS "truck_id",
         CASE WHEN "transaction_id" IN ('', 'NA', 'N/A', 'NULL', 'None') THEN NULL ELSE "transaction_id" END AS "transaction_id",
         CASE WHEN "total" IN ('', 'NA', 'N/A', 'NULL', 'None') THEN NULL ELSE "total" END AS "total",
         CASE WHEN "at" IN ('', 'NA', 'N/A', 'NULL', 'None') THEN NULL ELSE "at" END AS "at",
         CASE WHEN "truck_name" IN ('', 'NA', 'N/A', 'NULL', 'None') THEN NULL ELSE "truck_name" END AS "truck_name",
         CASE WHEN "truck_description" IN ('', 'NA', 'N/A', 'NULL', 'None') THEN NULL ELSE "truck_description" END AS "truck_description",
         CASE WHEN "has_card_reader" IN ('', 'NA', 'N/A', 'NULL', 'None') THEN NULL ELSE "has_card_reader" END AS "has_card_reader",
         CASE WHEN "fsa_rating" IN ('', 'NA', 'N/A', 'NULL', 'None') THEN NULL ELSE "fsa_rating" END AS "fsa_rating",
         CASE WHEN "payment_method" IN ('', 'NA', 'N/A', 'NULL', 'None') THEN NULL ELSE "payment_method" END AS "payment_method"
  FROM landed_rows),
reasons AS (
  SELECT file_name, line_no,
         CASE WHEN CASE WHEN regexp_full_match(transaction_id, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(transaction_id) AS BIGINT) END IS NULL THEN 'missing_id'
              WHEN CASE WHEN regexp_full_match("at", '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(replace("at", 'T', ' ') AS TIMESTAMP) END IS NULL THEN 'bad_time'
              WHEN total IS NOT NULL AND NOT regexp_full_match(regexp_replace(total, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN 'bad_total'
              WHEN has_card_reader IS NOT NULL AND NOT (regexp_full_match(regexp_replace(has_card_reader, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   OR lower(regexp_replace(has_card_reader, '^\s+|\s+$', '', 'g')) IN ('true', 'false')) THEN 'bad_flag'
         END AS reason
  FROM nulled)
SELECT file_name, line_no, reason, reason IN ('missing_id', 'bad_time') AS dropped
FROM reasons WHERE reason IS NOT NULL
