WITH stars AS (
  SELECT repo_id, actor_id, min(created_at) AS starred_at FROM silver_events
  WHERE event_type = 'WatchEvent' AND repo_id IS NOT NULL AND actor_id IS NOT NULL AND created_at IS NOT NULL
  GROUP BY repo_id, actor_id
), named AS (
  SELECT repo_id, repo_name FROM silver_events WHERE repo_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY repo_id ORDER BY created_at DESC NULLS LAST, repo_name ASC NULLS LAST) = 1
), days AS (
  SELECT repo_id, CAST(starred_at AS DATE) AS day, count(*) AS new_stars FROM stars GROUP BY ALL
)
SELECT repo_id, day, repo_name, new_stars,
       CAST(sum(new_stars) OVER (PARTITION BY repo_id ORDER BY day) AS BIGINT) AS total_stars
FROM days JOIN named USING (repo_id)
