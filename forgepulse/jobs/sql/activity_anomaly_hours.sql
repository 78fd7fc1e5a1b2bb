WITH hours AS (
  SELECT date_trunc('hour', (created_at AT TIME ZONE 'UTC')) AS h, count(*) AS n FROM silver_events WHERE created_at IS NOT NULL GROUP BY 1
), span AS (SELECT min(h) AS lo, max(h) AS hi FROM hours),
series AS (
  SELECT g.h AS hour_start, CAST(coalesce(hours.n, 0) AS BIGINT) AS events
  FROM span, generate_series(span.lo, span.hi, INTERVAL 1 HOUR) AS g(h)
  LEFT JOIN hours ON hours.h = g.h
),
stats AS (SELECT hour(hour_start) AS hod, avg(events) AS expected, stddev_pop(events) AS s FROM series GROUP BY 1)
SELECT hour_start AT TIME ZONE 'UTC' AS hour_start, events, CAST(expected AS DOUBLE) AS expected, (events - expected) / s AS z
FROM series JOIN stats ON hour(series.hour_start) = stats.hod
WHERE s > 0 AND abs(events - expected) > 3 * s
