SELECT org_id, min(org_login) AS org_login, CAST(count(*) AS BIGINT) AS events,
       CAST(count(DISTINCT actor_id) AS BIGINT) AS actors, CAST(count(DISTINCT repo_id) AS BIGINT) AS repos,
       min(created_at) AS first_seen, max(created_at) AS last_seen
FROM silver_events WHERE org_id IS NOT NULL
GROUP BY org_id
