SELECT CAST((created_at AT TIME ZONE 'UTC') AS DATE) AS day, event_type, CAST(count(*) AS BIGINT) AS events,
       CAST(count(DISTINCT actor_id) AS BIGINT) AS distinct_actors
FROM silver_events WHERE created_at IS NOT NULL
GROUP BY ALL
