SELECT event_id, actor_login,
       coalesce(contains(actor_login, 'bot'), false) AS is_bot,
       org_id IS NOT NULL AS is_org,
       coalesce(event_type = 'CreateEvent', false) AS is_create
FROM silver_events
