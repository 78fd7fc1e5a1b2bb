SELECT run_id, started_at,
       date_trunc('hour', started_at AT TIME ZONE 'UTC') - INTERVAL 1 MONTH AS archive_hour,
       strftime(date_trunc('hour', started_at AT TIME ZONE 'UTC') - INTERVAL 1 MONTH, '%Y-%m-%d-%-H') || '.json.gz' AS file_name
FROM ingest_runs
