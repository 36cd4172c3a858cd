-- Landed amount text in cents to an exact amount.
SELECT file_name, line_no, total AS total_text, CASE WHEN regexp_full_match(regexp_replace(total, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(ROUND(CAST(regexp_replace(total, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10)) * 0.01, 2) AS DECIMAL(18,2)) END AS amount FROM landed_rows
