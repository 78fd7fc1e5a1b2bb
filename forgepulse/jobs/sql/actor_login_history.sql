SELECT actor_id, actor_login, CAST(count(*) AS BIGINT) AS events,
       min(created_at) AS first_seen, max(created_at) AS last_seen,
       CAST(count(*) OVER (PARTITION BY actor_id) AS BIGINT) AS logins_for_actor
FROM silver_events
WHERE actor_id IS NOT NULL AND actor_login IS NOT NULL
GROUP BY actor_id, actor_login
