SELECT DISTINCT ON (customer_id) * EXCLUDE (ingestion_timestamp, written, texts)
FROM valid_customers
ORDER BY updated_at DESC NULLS FIRST, ingestion_timestamp DESC, texts DESC
