SELECT CAST((created_at AT TIME ZONE 'UTC') AS DATE) AS day, CAST(count(*) AS BIGINT) AS events,
       CAST(count(DISTINCT actor_id) AS BIGINT) AS active_actors,
       CAST(count(DISTINCT repo_id) AS BIGINT) AS active_repos,
       CAST(count(DISTINCT CASE WHEN coalesce(contains(actor_login, 'bot'), false) THEN actor_id END) AS BIGINT) AS bot_actors
FROM silver_events WHERE created_at IS NOT NULL
GROUP BY ALL
