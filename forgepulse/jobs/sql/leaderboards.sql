SELECT 'actors' AS board, rank, actor_login AS name, event_count, percentage_of_total FROM (WITH counts AS (
  SELECT actor_login, count(*) AS event_count FROM silver_events WHERE created_at > TIMESTAMPTZ '1970-01-01 00:00:00+00' GROUP BY actor_login
), total AS (SELECT sum(event_count) AS t FROM counts)
SELECT CAST(row_number() OVER (ORDER BY event_count DESC, actor_login ASC NULLS LAST) AS BIGINT) AS rank,
       actor_login, CAST(event_count AS BIGINT) AS event_count,
       CASE WHEN (CAST(t AS BIGINT)) > 0 THEN CAST(((event_count) * 20000 + (CAST(t AS BIGINT))) // (2 * (CAST(t AS BIGINT))) AS DOUBLE) / 100.0 END AS percentage_of_total
FROM counts, total
ORDER BY event_count DESC, actor_login ASC NULLS LAST
LIMIT 10)
UNION ALL
SELECT 'repos' AS board, rank, repo_name AS name, event_count, percentage_of_total FROM (WITH counts AS (
  SELECT repo_name, count(*) AS event_count FROM silver_events WHERE created_at > TIMESTAMPTZ '1970-01-01 00:00:00+00' GROUP BY repo_name
), total AS (SELECT sum(event_count) AS t FROM counts)
SELECT CAST(row_number() OVER (ORDER BY event_count DESC, repo_name ASC NULLS LAST) AS BIGINT) AS rank,
       repo_name, CAST(event_count AS BIGINT) AS event_count,
       CASE WHEN (CAST(t AS BIGINT)) > 0 THEN CAST(((event_count) * 20000 + (CAST(t AS BIGINT))) // (2 * (CAST(t AS BIGINT))) AS DOUBLE) / 100.0 END AS percentage_of_total
FROM counts, total
ORDER BY event_count DESC, repo_name ASC NULLS LAST
LIMIT 10)
