SELECT s.*
FROM silver_events s
WHERE s.created_at > coalesce((SELECT max(last_processed_timestamp) FROM gold_marks WHERE table_name = 'gold_top_repos'),
                              TIMESTAMPTZ '1970-01-01 00:00:00+00')
