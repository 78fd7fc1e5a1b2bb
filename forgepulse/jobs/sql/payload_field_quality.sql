WITH checked AS (
  SELECT payload, CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AS is_object
  FROM raw_events WHERE payload IS NOT NULL
), objects AS (SELECT payload FROM checked WHERE is_object),
invalid AS (SELECT CAST(count(*) FILTER (WHERE NOT is_object) AS BIGINT) AS invalid FROM checked)
SELECT 'id' AS field,
       CAST(count(*) FILTER (WHERE json_type(payload, '$.id') IS NOT NULL AND json_type(payload, '$.id') <> 'NULL') AS BIGINT) AS present,
       CAST(count(*) FILTER (WHERE NOT (json_type(payload, '$.id') IS NOT NULL AND json_type(payload, '$.id') <> 'NULL')) AS BIGINT) AS missing,
       CAST(count(*) FILTER (WHERE (json_type(payload, '$.id') IS NOT NULL AND json_type(payload, '$.id') <> 'NULL') AND NOT (json_type(payload, '$.id') IN ('BIGINT', 'UBIGINT') OR (json_type(payload, '$.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(payload, '$.id'), '-?[0-9]+') AND TRY_CAST(json_extract_string(payload, '$.id') AS BIGINT) IS NOT NULL))) AS BIGINT) AS unusable,
       (SELECT invalid FROM invalid) AS invalid_payloads
FROM objects
UNION ALL
SELECT 'type' AS field,
       CAST(count(*) FILTER (WHERE json_type(payload, '$.type') IS NOT NULL AND json_type(payload, '$.type') <> 'NULL') AS BIGINT) AS present,
       CAST(count(*) FILTER (WHERE NOT (json_type(payload, '$.type') IS NOT NULL AND json_type(payload, '$.type') <> 'NULL')) AS BIGINT) AS missing,
       CAST(count(*) FILTER (WHERE (json_type(payload, '$.type') IS NOT NULL AND json_type(payload, '$.type') <> 'NULL') AND false) AS BIGINT) AS unusable,
       (SELECT invalid FROM invalid) AS invalid_payloads
FROM objects
UNION ALL
SELECT 'created_at' AS field,
       CAST(count(*) FILTER (WHERE json_type(payload, '$.created_at') IS NOT NULL AND json_type(payload, '$.created_at') <> 'NULL') AS BIGINT) AS present,
       CAST(count(*) FILTER (WHERE NOT (json_type(payload, '$.created_at') IS NOT NULL AND json_type(payload, '$.created_at') <> 'NULL')) AS BIGINT) AS missing,
       CAST(count(*) FILTER (WHERE (json_type(payload, '$.created_at') IS NOT NULL AND json_type(payload, '$.created_at') <> 'NULL') AND NOT (json_type(payload, '$.created_at') = 'VARCHAR' AND ((regexp_full_match(json_extract_string(payload, '$.created_at'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(json_extract_string(payload, '$.created_at') || 'T00:00:00Z' AS TIMESTAMPTZ) IS NOT NULL) OR (regexp_full_match(json_extract_string(payload, '$.created_at'), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?') AND TRY_CAST(CASE WHEN regexp_matches(json_extract_string(payload, '$.created_at'), '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN json_extract_string(payload, '$.created_at') ELSE json_extract_string(payload, '$.created_at') || 'Z' END AS TIMESTAMPTZ) IS NOT NULL)))) AS BIGINT) AS unusable,
       (SELECT invalid FROM invalid) AS invalid_payloads
FROM objects
UNION ALL
SELECT 'actor.id' AS field,
       CAST(count(*) FILTER (WHERE json_type(payload, '$.actor.id') IS NOT NULL AND json_type(payload, '$.actor.id') <> 'NULL') AS BIGINT) AS present,
       CAST(count(*) FILTER (WHERE NOT (json_type(payload, '$.actor.id') IS NOT NULL AND json_type(payload, '$.actor.id') <> 'NULL')) AS BIGINT) AS missing,
       CAST(count(*) FILTER (WHERE (json_type(payload, '$.actor.id') IS NOT NULL AND json_type(payload, '$.actor.id') <> 'NULL') AND NOT (json_type(payload, '$.actor.id') IN ('BIGINT', 'UBIGINT') OR (json_type(payload, '$.actor.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(payload, '$.actor.id'), '-?[0-9]+') AND TRY_CAST(json_extract_string(payload, '$.actor.id') AS BIGINT) IS NOT NULL))) AS BIGINT) AS unusable,
       (SELECT invalid FROM invalid) AS invalid_payloads
FROM objects
UNION ALL
SELECT 'actor.login' AS field,
       CAST(count(*) FILTER (WHERE json_type(payload, '$.actor.login') IS NOT NULL AND json_type(payload, '$.actor.login') <> 'NULL') AS BIGINT) AS present,
       CAST(count(*) FILTER (WHERE NOT (json_type(payload, '$.actor.login') IS NOT NULL AND json_type(payload, '$.actor.login') <> 'NULL')) AS BIGINT) AS missing,
       CAST(count(*) FILTER (WHERE (json_type(payload, '$.actor.login') IS NOT NULL AND json_type(payload, '$.actor.login') <> 'NULL') AND false) AS BIGINT) AS unusable,
       (SELECT invalid FROM invalid) AS invalid_payloads
FROM objects
UNION ALL
SELECT 'repo.id' AS field,
       CAST(count(*) FILTER (WHERE json_type(payload, '$.repo.id') IS NOT NULL AND json_type(payload, '$.repo.id') <> 'NULL') AS BIGINT) AS present,
       CAST(count(*) FILTER (WHERE NOT (json_type(payload, '$.repo.id') IS NOT NULL AND json_type(payload, '$.repo.id') <> 'NULL')) AS BIGINT) AS missing,
       CAST(count(*) FILTER (WHERE (json_type(payload, '$.repo.id') IS NOT NULL AND json_type(payload, '$.repo.id') <> 'NULL') AND NOT (json_type(payload, '$.repo.id') IN ('BIGINT', 'UBIGINT') OR (json_type(payload, '$.repo.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(payload, '$.repo.id'), '-?[0-9]+') AND TRY_CAST(json_extract_string(payload, '$.repo.id') AS BIGINT) IS NOT NULL))) AS BIGINT) AS unusable,
       (SELECT invalid FROM invalid) AS invalid_payloads
FROM objects
UNION ALL
SELECT 'repo.name' AS field,
       CAST(count(*) FILTER (WHERE json_type(payload, '$.repo.name') IS NOT NULL AND json_type(payload, '$.repo.name') <> 'NULL') AS BIGINT) AS present,
       CAST(count(*) FILTER (WHERE NOT (json_type(payload, '$.repo.name') IS NOT NULL AND json_type(payload, '$.repo.name') <> 'NULL')) AS BIGINT) AS missing,
       CAST(count(*) FILTER (WHERE (json_type(payload, '$.repo.name') IS NOT NULL AND json_type(payload, '$.repo.name') <> 'NULL') AND false) AS BIGINT) AS unusable,
       (SELECT invalid FROM invalid) AS invalid_payloads
FROM objects
UNION ALL
SELECT 'org.id' AS field,
       CAST(count(*) FILTER (WHERE json_type(payload, '$.org.id') IS NOT NULL AND json_type(payload, '$.org.id') <> 'NULL') AS BIGINT) AS present,
       CAST(count(*) FILTER (WHERE NOT (json_type(payload, '$.org.id') IS NOT NULL AND json_type(payload, '$.org.id') <> 'NULL')) AS BIGINT) AS missing,
       CAST(count(*) FILTER (WHERE (json_type(payload, '$.org.id') IS NOT NULL AND json_type(payload, '$.org.id') <> 'NULL') AND NOT (json_type(payload, '$.org.id') IN ('BIGINT', 'UBIGINT') OR (json_type(payload, '$.org.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(payload, '$.org.id'), '-?[0-9]+') AND TRY_CAST(json_extract_string(payload, '$.org.id') AS BIGINT) IS NOT NULL))) AS BIGINT) AS unusable,
       (SELECT invalid FROM invalid) AS invalid_payloads
FROM objects
UNION ALL
SELECT 'org.login' AS field,
       CAST(count(*) FILTER (WHERE json_type(payload, '$.org.login') IS NOT NULL AND json_type(payload, '$.org.login') <> 'NULL') AS BIGINT) AS present,
       CAST(count(*) FILTER (WHERE NOT (json_type(payload, '$.org.login') IS NOT NULL AND json_type(payload, '$.org.login') <> 'NULL')) AS BIGINT) AS missing,
       CAST(count(*) FILTER (WHERE (json_type(payload, '$.org.login') IS NOT NULL AND json_type(payload, '$.org.login') <> 'NULL') AND false) AS BIGINT) AS unusable,
       (SELECT invalid FROM invalid) AS invalid_payloads
FROM objects
