SELECT DISTINCT ON (order_item_id) * EXCLUDE (ingestion_timestamp, written, texts)
FROM valid_order_items
ORDER BY ingestion_timestamp DESC, texts DESC
