WITH counts AS (
  SELECT event_type, count(*) AS event_count FROM silver_events WHERE created_at > TIMESTAMPTZ '1970-01-01 00:00:00+00' GROUP BY event_type
), total AS (SELECT CAST(sum(event_count) AS BIGINT) AS t FROM counts)
SELECT event_type, CAST(event_count AS BIGINT) AS event_count, CASE WHEN (t) > 0 THEN CAST(((event_count) * 20000 + (t)) // (2 * (t)) AS DOUBLE) / 100.0 END AS percentage
FROM counts, total
