SELECT DISTINCT ON (store_id) * EXCLUDE (batch_id, ingestion_timestamp, written, texts)
FROM typed_stores
WHERE store_id IS NOT NULL
ORDER BY ingestion_timestamp DESC, texts DESC
