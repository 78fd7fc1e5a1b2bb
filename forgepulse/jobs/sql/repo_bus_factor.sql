WITH named AS (
  SELECT repo_id, repo_name FROM silver_events WHERE repo_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY repo_id ORDER BY created_at DESC NULLS LAST, repo_name ASC NULLS LAST) = 1
), people AS (
  SELECT repo_id, actor_id, count(DISTINCT event_id) AS each FROM silver_events
  WHERE event_type = 'PushEvent' AND event_id IS NOT NULL AND repo_id IS NOT NULL AND actor_id IS NOT NULL
    AND NOT coalesce(contains(actor_login, 'bot'), false)
  GROUP BY repo_id, actor_id
), ranked AS (
  SELECT repo_id, row_number() OVER w AS people, sum(each) OVER w AS made, sum(each) OVER (PARTITION BY repo_id) AS pushes
  FROM people WINDOW w AS (PARTITION BY repo_id ORDER BY each DESC, actor_id ROWS UNBOUNDED PRECEDING)
)
SELECT repo_id, any_value(repo_name) AS repo_name, count(*) AS pushers, CAST(any_value(pushes) AS BIGINT) AS pushes,
       min(people) FILTER (WHERE 2 * made >= pushes) AS bus_factor
FROM ranked JOIN named USING (repo_id) GROUP BY repo_id
