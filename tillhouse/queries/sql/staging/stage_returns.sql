SELECT DISTINCT ON (return_id) * EXCLUDE (ingestion_timestamp, written, texts)
FROM valid_returns
ORDER BY ingestion_timestamp DESC, texts DESC
