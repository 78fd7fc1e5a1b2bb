WITH used AS (
  SELECT actor_id, CAST(date_trunc('week', created_at) AS DATE) AS active_week
  FROM silver_events WHERE actor_id IS NOT NULL AND created_at IS NOT NULL
), cohorts AS (SELECT actor_id, min(active_week) AS cohort_week FROM used GROUP BY actor_id),
sizes AS (SELECT cohort_week, count(*) AS n FROM cohorts GROUP BY cohort_week),
cells AS (
  SELECT cohort_week, active_week, count(DISTINCT actor_id) AS a, count(*) AS e
  FROM used JOIN cohorts USING (actor_id) GROUP BY cohort_week, active_week
)
SELECT cohort_week, active_week, CAST((active_week - cohort_week) // 7 AS INTEGER) AS weeks_after,
       CAST(n AS BIGINT) AS cohort_size, CAST(a AS BIGINT) AS active_actors, CAST(e AS BIGINT) AS events,
       CAST((a * 20000 + n) // (2 * n) AS DOUBLE) / 100.0 AS percentage
FROM cells JOIN sizes USING (cohort_week)
