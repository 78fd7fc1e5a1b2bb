WITH latest AS (
  SELECT actor_id, actor_login, is_bot,
         row_number() OVER (PARTITION BY actor_id ORDER BY reviewed_at DESC, review_id DESC) AS rn
  FROM actor_labels
)
SELECT is_bot AS labelled_bot, contains(actor_login, 'bot') AS rule_bot, CAST(count(*) AS BIGINT) AS actors
FROM latest WHERE rn = 1 AND actor_login IS NOT NULL
GROUP BY ALL
