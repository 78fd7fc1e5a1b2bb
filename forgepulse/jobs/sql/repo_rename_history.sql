WITH per_name AS (
  SELECT repo_id, repo_name, CAST(count(*) AS BIGINT) AS events,
         min(created_at) AS first_seen, max(created_at) AS last_seen,
         CAST(count(*) OVER (PARTITION BY repo_id) AS BIGINT) AS names_for_repo
  FROM silver_events
  WHERE repo_id IS NOT NULL AND repo_name IS NOT NULL
  GROUP BY repo_id, repo_name
)
SELECT * FROM per_name WHERE names_for_repo > 1
