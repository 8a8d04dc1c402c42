WITH parents AS (
    SELECT name, key, min(ingestion_timestamp)::DATE AS known_since
    FROM (
        SELECT 'customer_id' AS name, customer_id AS key, ingestion_timestamp FROM typed_customers
        UNION ALL SELECT 'store_id', store_id, ingestion_timestamp FROM typed_stores
        UNION ALL SELECT 'order_id', order_id, ingestion_timestamp FROM typed_orders
        UNION ALL SELECT 'product_id', product_id, ingestion_timestamp FROM typed_products
        UNION ALL SELECT 'order_item_id', order_item_id, ingestion_timestamp FROM typed_order_items
    )
    GROUP BY ALL
), children (child_table, name, key, ingested) AS (
    SELECT 'raw_orders', 'customer_id', customer_id, ingestion_timestamp FROM typed_orders
    UNION ALL SELECT 'raw_orders', 'store_id', store_id, ingestion_timestamp FROM typed_orders
    UNION ALL SELECT 'raw_order_items', 'order_id', order_id, ingestion_timestamp FROM typed_order_items
    UNION ALL SELECT 'raw_order_items', 'product_id', product_id, ingestion_timestamp FROM typed_order_items
    UNION ALL SELECT 'raw_returns', 'order_item_id', order_item_id, ingestion_timestamp FROM typed_returns
    UNION ALL SELECT 'raw_sales_targets', 'store_id', store_id, ingestion_timestamp FROM typed_sales_targets
), links (child_table, name) AS (
    VALUES
        ('raw_orders', 'customer_id'), ('raw_orders', 'store_id'), ('raw_order_items', 'order_id'),
        ('raw_order_items', 'product_id'), ('raw_returns', 'order_item_id'), ('raw_sales_targets', 'store_id')
)
SELECT
    child_table,
    name AS child_column,
    count(ingested) AS child_rows,
    count(ingested) - count(key) AS null_rows,
    count(key) FILTER (known_since IS NULL) AS orphan_rows,
    count(DISTINCT key) FILTER (known_since IS NULL) AS orphan_keys,
    count(*) FILTER (ingested::DATE < known_since) AS early_rows
FROM links LEFT JOIN children USING (child_table, name) LEFT JOIN parents USING (name, key)
GROUP BY ALL
