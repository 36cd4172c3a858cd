-- Landed sale-time text parsed strictly, row by row.
SELECT file_name, line_no, "at" AS at_text, CASE WHEN regexp_full_match("at", '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(replace("at", 'T', ' ') AS TIMESTAMP) END AS "at" FROM landed_rows
