SELECT raw_id, sync_id, extracted_at, source_file, payload FROM raw_events WHERE payload IS NOT NULL
