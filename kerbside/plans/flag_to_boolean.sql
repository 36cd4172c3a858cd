-- Landed card-reader flag text to a boolean.
SELECT file_name, line_no, has_card_reader AS flag_text, CASE WHEN has_card_reader IS NULL THEN false WHEN regexp_full_match(regexp_replace(has_card_reader, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN abs(CAST(regexp_replace(has_card_reader, '^\s+|\s+$', '', 'g') AS DOUBLE)) >= 1
            WHEN lower(regexp_replace(has_card_reader, '^\s+|\s+$', '', 'g')) = 'true' THEN true ELSE false END AS has_card_reader FROM landed_rows
