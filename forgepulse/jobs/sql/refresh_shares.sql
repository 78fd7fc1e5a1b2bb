WITH total AS (SELECT CAST(sum(event_count) AS BIGINT) AS t FROM gold_event_distribution)
SELECT event_type, event_count, CASE WHEN (t) > 0 THEN CAST(((event_count) * 20000 + (t)) // (2 * (t)) AS DOUBLE) / 100.0 END AS percentage, last_updated
FROM gold_event_distribution, total
