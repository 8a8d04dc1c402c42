SELECT
    line.order_item_id,
    line.order_id,
    min(line.ingestion_timestamp) AS first_seen,
    min(greatest(line.ingestion_timestamp, head.ingestion_timestamp)) FILTER (head.order_id IS NOT NULL) AS matched_at,
    if(matched_at IS NULL, 'orphan', 'matched') AS status
FROM raw_order_items line
LEFT JOIN raw_orders head
    ON head.order_id = line.order_id
    AND head.ingestion_timestamp >= line.ingestion_timestamp - INTERVAL 168 HOURS
    AND head.ingestion_timestamp <= line.ingestion_timestamp + INTERVAL 168 HOURS
WHERE line.order_item_id <> '' AND line.order_id <> ''
GROUP BY line.order_item_id, line.order_id
