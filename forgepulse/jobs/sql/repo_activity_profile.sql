WITH named AS (
  SELECT repo_id, repo_name,
         row_number() OVER (PARTITION BY repo_id ORDER BY created_at DESC NULLS LAST, repo_name ASC NULLS LAST) AS rn
  FROM silver_events WHERE repo_id IS NOT NULL
), agg AS (
  SELECT repo_id, CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT actor_id) AS BIGINT) AS actors,
         CAST(count(*) FILTER (WHERE event_type = 'PushEvent') AS BIGINT) AS push_events,
         min(created_at) AS first_seen, max(created_at) AS last_seen
  FROM silver_events WHERE repo_id IS NOT NULL GROUP BY repo_id
)
SELECT agg.repo_id, named.repo_name, events, actors, push_events, first_seen, last_seen
FROM agg JOIN named ON named.repo_id = agg.repo_id AND named.rn = 1
