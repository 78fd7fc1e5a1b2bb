WITH manifest AS (
  SELECT DISTINCT date_trunc('hour', started_at AT TIME ZONE 'UTC') - INTERVAL 1 MONTH AS archive_hour FROM ingest_runs
), span AS (SELECT min(archive_hour) AS lo, max(archive_hour) AS hi FROM manifest)
SELECT g.h AS archive_hour, strftime(g.h, '%Y-%m-%d-%-H') || '.json.gz' AS file_name
FROM span, generate_series(span.lo, span.hi, INTERVAL 1 HOUR) AS g(h)
WHERE g.h NOT IN (SELECT archive_hour FROM manifest)
