WITH per_org AS (
  SELECT org_id, CAST(count(*) AS BIGINT) AS event_count, min(org_login) AS org_login
  FROM silver_events WHERE org_id IS NOT NULL GROUP BY org_id
), total AS (SELECT CAST(sum(event_count) AS BIGINT) AS t FROM per_org)
SELECT CAST(row_number() OVER (ORDER BY event_count DESC, org_id ASC) AS BIGINT) AS rank,
       org_id, org_login, event_count,
       CASE WHEN t > 0 THEN CAST((event_count * 20000 + t) // (2 * t) AS DOUBLE) / 100.0 END AS percentage_of_org_events
FROM per_org, total
ORDER BY event_count DESC, org_id ASC
LIMIT 10
