-- Partition start time named by each lake object path.
WITH hours AS (
  SELECT path, size_bytes, modified_at,
         CASE WHEN y >= 1 AND h < 24 THEN TRY_CAST(printf('%04d-%02d-%02d %02d:00:00', y, mo, d, h) AS TIMESTAMP) END AS partition_hour
  FROM (
    SELECT path, size_bytes, modified_at,
           TRY_CAST(NULLIF(regexp_extract(path, 'year=(\d{4})/month=(\d{1,2})/day=(\d{1,2})/hour=(\d{1,2})', 1), '') AS INTEGER) AS y,
           TRY_CAST(NULLIF(regexp_extract(path, 'year=(\d{4})/month=(\d{1,2})/day=(\d{1,2})/hour=(\d{1,2})', 2), '') AS INTEGER) AS mo,
           TRY_CAST(NULLIF(regexp_extract(path, 'year=(\d{4})/month=(\d{1,2})/day=(\d{1,2})/hour=(\d{1,2})', 3), '') AS INTEGER) AS d,
           TRY_CAST(NULLIF(regexp_extract(path, 'year=(\d{4})/month=(\d{1,2})/day=(\d{1,2})/hour=(\d{1,2})', 4), '') AS INTEGER) AS h
    FROM lake_files) parts)
SELECT path, partition_hour FROM hours WHERE partition_hour IS NOT NULL
