WITH per_id AS (
  SELECT event_id, count(*) AS n,
         count(DISTINCT (event_type, created_at, actor_id, actor_login, repo_id, repo_name, org_id, org_login)) AS variants
  FROM silver_events WHERE event_id IS NOT NULL GROUP BY event_id
)
SELECT
  CAST((SELECT count(*) FROM silver_events) AS BIGINT) AS rows,
  CAST((SELECT count(*) FROM silver_events WHERE event_id IS NULL) AS BIGINT) AS null_event_ids,
  CAST((SELECT count(*) FROM silver_events WHERE event_id IS NULL AND event_type IS NULL AND created_at IS NULL
        AND actor_id IS NULL AND actor_login IS NULL AND repo_id IS NULL AND repo_name IS NULL
        AND org_id IS NULL AND org_login IS NULL) AS BIGINT) AS all_null_rows,
  CAST((SELECT coalesce(sum(n - 1), 0) FROM per_id) AS BIGINT) AS duplicate_rows,
  CAST((SELECT count(*) FROM per_id WHERE variants > 1) AS BIGINT) AS conflicting_ids,
  CAST((SELECT count(*) FROM silver_events WHERE created_at IS NULL) AS BIGINT) AS null_created_at,
  CAST((SELECT count(*) FROM silver_events WHERE repo_id IS NULL) AS BIGINT) AS null_repo_id
