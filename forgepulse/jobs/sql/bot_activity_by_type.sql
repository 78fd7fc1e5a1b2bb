SELECT coalesce(contains(actor_login, 'bot'), false) AS is_bot, event_type,
       CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT actor_id) AS BIGINT) AS actors
FROM silver_events
GROUP BY ALL
