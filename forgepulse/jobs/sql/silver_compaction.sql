WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY event_type NULLS FIRST, created_at NULLS FIRST,
                               actor_id NULLS FIRST, actor_login NULLS FIRST, repo_id NULLS FIRST,
                               repo_name NULLS FIRST, org_id NULLS FIRST, org_login NULLS FIRST) AS rn
  FROM silver_events WHERE event_id IS NOT NULL
)
SELECT event_id, event_type, created_at, actor_id, actor_login, repo_id, repo_name, org_id, org_login
FROM ranked WHERE rn = 1
