SELECT CAST(hour((created_at AT TIME ZONE 'UTC')) AS INTEGER) AS hour_of_day,
       CAST(dayofweek((created_at AT TIME ZONE 'UTC')) + 1 AS INTEGER) AS day_of_week_index,
       ['Sun', 'Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat'][dayofweek((created_at AT TIME ZONE 'UTC')) + 1] AS day_of_week_name,
       CAST(count(*) AS BIGINT) AS event_count
FROM silver_events
WHERE created_at > TIMESTAMPTZ '1970-01-01 00:00:00+00'
GROUP BY ALL
