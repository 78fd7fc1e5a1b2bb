WITH stars AS (
  SELECT repo_id, actor_id, min(created_at) AS starred_at FROM silver_events
  WHERE event_type = 'WatchEvent' AND repo_id IS NOT NULL AND actor_id IS NOT NULL AND created_at IS NOT NULL
  GROUP BY repo_id, actor_id
), named AS (
  SELECT repo_id, repo_name FROM silver_events WHERE repo_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY repo_id ORDER BY created_at DESC NULLS LAST, repo_name ASC NULLS LAST) = 1
), meets AS (
  SELECT a.repo_id, a.actor_id AS one, b.actor_id AS other
  FROM stars a JOIN stars b ON a.repo_id = b.repo_id AND a.actor_id <> b.actor_id
    AND b.starred_at BETWEEN a.starred_at - INTERVAL 24 HOUR AND a.starred_at + INTERVAL 24 HOUR
), often AS (
  SELECT one, other FROM meets GROUP BY one, other HAVING count(*) >= 2
), suspicious AS (
  SELECT DISTINCT repo_id, one AS actor_id FROM meets SEMI JOIN often USING (one, other)
), counts AS (
  SELECT repo_id, count(*) AS stars, count(suspicious.actor_id) AS suspicious_stars
  FROM stars LEFT JOIN suspicious USING (repo_id, actor_id) GROUP BY repo_id
)
SELECT repo_id, repo_name, stars, suspicious_stars,
       CAST((20000 * suspicious_stars + stars) // (2 * stars) AS DOUBLE) / 100 AS percentage
FROM counts JOIN named USING (repo_id)
