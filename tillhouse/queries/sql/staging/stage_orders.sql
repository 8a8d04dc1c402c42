SELECT DISTINCT ON (order_id) * EXCLUDE (ingestion_timestamp, written, texts)
FROM valid_orders
ORDER BY updated_at DESC NULLS FIRST, ingestion_timestamp DESC, texts DESC
