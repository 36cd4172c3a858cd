-- Source sales strictly after the lake's newest partition hour.
WITH w AS (SELECT MAX(make_timestamp(year, month, day, hour, 0, 0)) AS wm FROM lake_transactions)
SELECT s.* FROM truck_transactions s, w WHERE w.wm IS NULL OR s."at" > w.wm
