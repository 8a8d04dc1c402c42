SELECT DISTINCT ON (product_id) * EXCLUDE (ingestion_timestamp, written, texts)
FROM valid_products
ORDER BY updated_at DESC NULLS FIRST, ingestion_timestamp DESC, texts DESC
