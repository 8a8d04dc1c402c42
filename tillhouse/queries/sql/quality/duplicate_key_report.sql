-- The last three texts of a row are its lineage.
WITH keyed (table_name, texts, batch_id, ingestion_timestamp, edited) AS (
    SELECT 'raw_customers', texts, batch_id, ingestion_timestamp, written.updated_at FROM typed_customers
    UNION ALL SELECT 'raw_products', texts, batch_id, ingestion_timestamp, written.updated_at FROM typed_products
    UNION ALL SELECT 'raw_orders', texts, batch_id, ingestion_timestamp, written.updated_at FROM typed_orders
    UNION ALL SELECT 'raw_order_items', texts, batch_id, ingestion_timestamp, '' FROM typed_order_items
    UNION ALL SELECT 'raw_returns', texts, batch_id, ingestion_timestamp, '' FROM typed_returns
)
SELECT
    table_name,
    texts[1] AS record_key,
    count(*) AS row_count,
    count(DISTINCT texts[:-4]) AS distinct_records,
    count(DISTINCT batch_id) AS batches,
    count(DISTINCT (ingestion_timestamp, edited, texts[:-4])) > count(DISTINCT (ingestion_timestamp, edited))
        AS conflict
FROM keyed
WHERE record_key <> ''
GROUP BY table_name, record_key
HAVING row_count > 1
