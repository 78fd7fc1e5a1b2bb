WITH base AS (
  SELECT
    count(event_id) AS total_events,
    count(DISTINCT actor_id) AS distinct_actors,
    count(DISTINCT repo_id) AS distinct_repos,
    count(DISTINCT CASE WHEN coalesce(contains(actor_login, 'bot'), false) THEN actor_id END) AS bot_actors,
    count(CASE WHEN coalesce(contains(actor_login, 'bot'), false) THEN actor_id END) AS bot_events,
    count(DISTINCT CASE WHEN org_id IS NOT NULL THEN actor_id END) AS org_actors,
    count(CASE WHEN org_id IS NOT NULL THEN actor_id END) AS org_events,
    count(CASE WHEN event_type = 'CreateEvent' THEN repo_id END) AS create_events
  FROM silver_events
)
SELECT * FROM (SELECT 'Total Events' AS metric_name, CAST(total_events AS BIGINT) AS value, CAST(NULL AS DOUBLE) AS percentage FROM base
UNION ALL SELECT 'Distinct Actors', distinct_actors, NULL FROM base
UNION ALL SELECT 'Distinct Repositories', distinct_repos, NULL FROM base
UNION ALL SELECT 'Create Events', create_events, NULL FROM base
UNION ALL SELECT 'Bot Actors (Distinct)', bot_actors, CASE WHEN (distinct_actors) > 0 THEN CAST(((bot_actors) * 20000 + (distinct_actors)) // (2 * (distinct_actors)) AS DOUBLE) / 100.0 END FROM base
UNION ALL SELECT 'Bot Events (Total)', bot_events, CASE WHEN (total_events) > 0 THEN CAST(((bot_events) * 20000 + (total_events)) // (2 * (total_events)) AS DOUBLE) / 100.0 END FROM base
UNION ALL SELECT 'Org Actors (Distinct)', org_actors, CASE WHEN (distinct_actors) > 0 THEN CAST(((org_actors) * 20000 + (distinct_actors)) // (2 * (distinct_actors)) AS DOUBLE) / 100.0 END FROM base
UNION ALL SELECT 'Org Events (Total)', org_events, CASE WHEN (total_events) > 0 THEN CAST(((org_events) * 20000 + (total_events)) // (2 * (total_events)) AS DOUBLE) / 100.0 END FROM base) WHERE metric_name IN ('Bot Actors (Distinct)', 'Org Actors (Distinct)')
