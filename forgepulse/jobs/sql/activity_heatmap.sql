WITH cells AS (
  SELECT hour((created_at AT TIME ZONE 'UTC')) AS h, dayofweek((created_at AT TIME ZONE 'UTC')) + 1 AS d, count(*) AS n
  FROM silver_events WHERE created_at > TIMESTAMPTZ '1970-01-01 00:00:00+00' GROUP BY ALL
), days AS (SELECT CAST(i AS INTEGER) AS d FROM range(1, 8) t(i))
SELECT days.d AS day_of_week_index, ['Sun', 'Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat'][days.d] AS day_of_week_name,
       CAST(coalesce(sum(CASE WHEN h = 0 THEN n END), 0) AS BIGINT) AS h0,
       CAST(coalesce(sum(CASE WHEN h = 1 THEN n END), 0) AS BIGINT) AS h1,
       CAST(coalesce(sum(CASE WHEN h = 2 THEN n END), 0) AS BIGINT) AS h2,
       CAST(coalesce(sum(CASE WHEN h = 3 THEN n END), 0) AS BIGINT) AS h3,
       CAST(coalesce(sum(CASE WHEN h = 4 THEN n END), 0) AS BIGINT) AS h4,
       CAST(coalesce(sum(CASE WHEN h = 5 THEN n END), 0) AS BIGINT) AS h5,
       CAST(coalesce(sum(CASE WHEN h = 6 THEN n END), 0) AS BIGINT) AS h6,
       CAST(coalesce(sum(CASE WHEN h = 7 THEN n END), 0) AS BIGINT) AS h7,
       CAST(coalesce(sum(CASE WHEN h = 8 THEN n END), 0) AS BIGINT) AS h8,
       CAST(coalesce(sum(CASE WHEN h = 9 THEN n END), 0) AS BIGINT) AS h9,
       CAST(coalesce(sum(CASE WHEN h = 10 THEN n END), 0) AS BIGINT) AS h10,
       CAST(coalesce(sum(CASE WHEN h = 11 THEN n END), 0) AS BIGINT) AS h11,
       CAST(coalesce(sum(CASE WHEN h = 12 THEN n END), 0) AS BIGINT) AS h12,
       CAST(coalesce(sum(CASE WHEN h = 13 THEN n END), 0) AS BIGINT) AS h13,
       CAST(coalesce(sum(CASE WHEN h = 14 THEN n END), 0) AS BIGINT) AS h14,
       CAST(coalesce(sum(CASE WHEN h = 15 THEN n END), 0) AS BIGINT) AS h15,
       CAST(coalesce(sum(CASE WHEN h = 16 THEN n END), 0) AS BIGINT) AS h16,
       CAST(coalesce(sum(CASE WHEN h = 17 THEN n END), 0) AS BIGINT) AS h17,
       CAST(coalesce(sum(CASE WHEN h = 18 THEN n END), 0) AS BIGINT) AS h18,
       CAST(coalesce(sum(CASE WHEN h = 19 THEN n END), 0) AS BIGINT) AS h19,
       CAST(coalesce(sum(CASE WHEN h = 20 THEN n END), 0) AS BIGINT) AS h20,
       CAST(coalesce(sum(CASE WHEN h = 21 THEN n END), 0) AS BIGINT) AS h21,
       CAST(coalesce(sum(CASE WHEN h = 22 THEN n END), 0) AS BIGINT) AS h22,
       CAST(coalesce(sum(CASE WHEN h = 23 THEN n END), 0) AS BIGINT) AS h23
FROM days LEFT JOIN cells ON cells.d = days.d
GROUP BY days.d
