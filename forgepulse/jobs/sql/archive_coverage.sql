WITH manifest AS (
  SELECT strftime(date_trunc('hour', started_at AT TIME ZONE 'UTC') - INTERVAL 1 MONTH, '%Y-%m-%d-%-H') || '.json.gz' AS file_name
  FROM ingest_runs
), asked AS (SELECT file_name, count(*) AS runs FROM manifest GROUP BY file_name),
objects AS (SELECT file_name, count(*) AS objects, max(size_bytes) AS max_size_bytes FROM landed_files GROUP BY file_name)
SELECT asked.file_name, CAST(runs AS BIGINT) AS runs, CAST(coalesce(objects, 0) AS BIGINT) AS objects, max_size_bytes,
       CASE WHEN coalesce(objects, 0) = 0 THEN 'missing' ELSE 'landed' END AS status
FROM asked LEFT JOIN objects ON objects.file_name = asked.file_name
