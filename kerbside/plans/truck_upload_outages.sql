-- Every truck and three-hourly window without a line from it, joined into runs.
WITH uploads AS (
  SELECT DISTINCT CASE WHEN regexp_full_match(truck_id, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(truck_id) AS BIGINT) END AS truck_id,
         time_bucket(INTERVAL 3 HOUR, landed_at, TIMESTAMP '2024-01-01') AS due
  FROM landed_rows),
windows AS (SELECT UNNEST(generate_series(MIN(due), MAX(due), INTERVAL 3 HOUR)) AS due FROM uploads),
ids AS (SELECT DISTINCT truck_id FROM trucks),
missed AS (
  SELECT i.truck_id, w.due, w.due - INTERVAL 3 HOUR * ROW_NUMBER() OVER (PARTITION BY i.truck_id ORDER BY w.due) AS run
  FROM ids i CROSS JOIN windows w
  WHERE NOT EXISTS (SELECT 1 FROM uploads u WHERE u.truck_id = i.truck_id AND u.due = w.due)),
outages AS (
  SELECT truck_id, MIN(due) AS outage_start, MAX(due) + INTERVAL 3 HOUR AS outage_end, COUNT(*) AS missed_uploads
  FROM missed GROUP BY truck_id, run)
SELECT t.truck_id, t.truck_name, o.outage_start, o.outage_end, o.missed_uploads
FROM trucks t JOIN outages o ON t.truck_id = o.truck_id
