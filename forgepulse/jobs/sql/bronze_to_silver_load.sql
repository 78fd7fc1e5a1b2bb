WITH src AS (
  SELECT raw_id, sync_id, extracted_at, source_file, payload,
         CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AS is_object
  FROM raw_events
  WHERE payload IS NOT NULL
),
fields AS (
  SELECT raw_id, sync_id, extracted_at, source_file, payload, is_object,
         CASE WHEN is_object THEN json_type(payload, '$.id') END AS id_t,
         CASE WHEN is_object THEN json_extract_string(payload, '$.id') END AS id_s,
         CASE WHEN is_object THEN json_extract_string(payload, '$.type') END AS event_type,
         CASE WHEN is_object THEN json_type(payload, '$.created_at') END AS ts_t,
         CASE WHEN is_object THEN json_extract_string(payload, '$.created_at') END AS ts_s,
         CASE WHEN is_object THEN json_type(payload, '$.actor.id') END AS actor_t,
         CASE WHEN is_object THEN json_extract_string(payload, '$.actor.id') END AS actor_s,
         CASE WHEN is_object THEN json_extract_string(payload, '$.actor.login') END AS actor_login,
         CASE WHEN is_object THEN json_type(payload, '$.repo.id') END AS repo_t,
         CASE WHEN is_object THEN json_extract_string(payload, '$.repo.id') END AS repo_s,
         CASE WHEN is_object THEN json_extract_string(payload, '$.repo.name') END AS repo_name,
         CASE WHEN is_object THEN json_type(payload, '$.org.id') END AS org_t,
         CASE WHEN is_object THEN json_extract_string(payload, '$.org.id') END AS org_s,
         CASE WHEN is_object THEN json_extract_string(payload, '$.org.login') END AS org_login
  FROM src
),
parsed AS (
  SELECT raw_id, sync_id, extracted_at, source_file, payload, is_object,
         CASE WHEN id_t IN ('BIGINT', 'UBIGINT') OR (id_t = 'VARCHAR' AND regexp_full_match(id_s, '-?[0-9]+'))
              THEN TRY_CAST(id_s AS BIGINT) END AS event_id,
         event_type,
         CASE WHEN ts_t <> 'VARCHAR' THEN NULL
              WHEN regexp_full_match(ts_s, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(ts_s || 'T00:00:00Z' AS TIMESTAMPTZ)
              WHEN regexp_full_match(ts_s, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?')
              THEN TRY_CAST(CASE WHEN regexp_matches(ts_s, '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN ts_s ELSE ts_s || 'Z' END AS TIMESTAMPTZ)
         END AS created_at,
         CASE WHEN actor_t IN ('BIGINT', 'UBIGINT') OR (actor_t = 'VARCHAR' AND regexp_full_match(actor_s, '-?[0-9]+'))
              THEN TRY_CAST(actor_s AS BIGINT) END AS actor_id,
         actor_login,
         CASE WHEN repo_t IN ('BIGINT', 'UBIGINT') OR (repo_t = 'VARCHAR' AND regexp_full_match(repo_s, '-?[0-9]+'))
              THEN TRY_CAST(repo_s AS BIGINT) END AS repo_id,
         repo_name,
         CASE WHEN org_t IN ('BIGINT', 'UBIGINT') OR (org_t = 'VARCHAR' AND regexp_full_match(org_s, '-?[0-9]+'))
              THEN TRY_CAST(org_s AS BIGINT) END AS org_id,
         org_login
  FROM fields
),
smallest AS (
  SELECT event_id, event_type, created_at, actor_id, actor_login, repo_id, repo_name, org_id, org_login,
         count(*) OVER (PARTITION BY event_id) AS copies,
         row_number() OVER (PARTITION BY event_id ORDER BY event_type NULLS FIRST, created_at NULLS FIRST,
                            actor_id NULLS FIRST, actor_login NULLS FIRST, repo_id NULLS FIRST,
                            repo_name NULLS FIRST, org_id NULLS FIRST, org_login NULLS FIRST) AS rn
  FROM parsed
  WHERE event_id IS NOT NULL
),
appended AS (
  SELECT event_id, event_type, created_at, actor_id, actor_login, repo_id, repo_name, org_id, org_login
  FROM smallest
  WHERE rn = 1 AND event_id NOT IN (SELECT event_id FROM silver_events WHERE event_id IS NOT NULL)
)
SELECT * FROM appended
