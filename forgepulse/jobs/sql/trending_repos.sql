WITH used AS (
  SELECT * FROM silver_events WHERE repo_id IS NOT NULL AND actor_id IS NOT NULL AND created_at IS NOT NULL
), latest AS (SELECT max(created_at) AS t FROM used),
counts AS (
  SELECT repo_id,
         count(DISTINCT actor_id) FILTER (WHERE created_at > t - INTERVAL 7 DAY) AS r,
         count(DISTINCT actor_id) FILTER (WHERE created_at > t - INTERVAL 14 DAY AND created_at <= t - INTERVAL 7 DAY) AS e
  FROM used, latest GROUP BY repo_id
), top AS (SELECT *, row_number() OVER (ORDER BY r - e DESC, repo_id) AS rank FROM counts WHERE r > e),
named AS (
  SELECT repo_id, repo_name,
         row_number() OVER (PARTITION BY repo_id ORDER BY created_at DESC NULLS LAST, repo_name ASC NULLS LAST) AS rn
  FROM silver_events
)
SELECT CAST(rank AS BIGINT) AS rank, top.repo_id, repo_name, CAST(r AS BIGINT) AS recent_actors,
       CAST(e AS BIGINT) AS earlier_actors, CAST(r - e AS BIGINT) AS growth
FROM top JOIN named ON named.repo_id = top.repo_id AND rn = 1 WHERE rank <= 10
