WITH loads AS (
    SELECT 'customers' AS feed, batch_id, ingestion_timestamp FROM raw_customers
    UNION ALL SELECT 'products', batch_id, ingestion_timestamp FROM raw_products
    UNION ALL SELECT 'orders', batch_id, ingestion_timestamp FROM raw_orders
    UNION ALL SELECT 'order_items', batch_id, ingestion_timestamp FROM raw_order_items
    UNION ALL SELECT 'returns', batch_id, ingestion_timestamp FROM raw_returns
    UNION ALL SELECT 'stores', batch_id, ingestion_timestamp FROM raw_stores
    UNION ALL SELECT 'targets', batch_id, ingestion_timestamp FROM raw_sales_targets
)
SELECT
    batch_id,
    count(*) FILTER (feed = 'customers') AS customer_rows,
    count(*) FILTER (feed = 'products') AS product_rows,
    count(*) FILTER (feed = 'orders') AS order_rows,
    count(*) FILTER (feed = 'order_items') AS order_item_rows,
    count(*) FILTER (feed = 'returns') AS return_rows,
    count(*) FILTER (feed = 'stores') AS store_rows,
    count(*) FILTER (feed = 'targets') AS target_rows,
    count(*) AS rows_extracted,
    min(ingestion_timestamp) AS first_load,
    max(ingestion_timestamp) AS last_load,
    count(DISTINCT (feed, ingestion_timestamp)) > count(DISTINCT feed) AS retried
FROM loads
GROUP BY batch_id
