WITH every_row AS (
    SELECT 'raw_customers' AS table_name, batch_id, ingestion_timestamp, texts FROM typed_customers
    UNION ALL SELECT 'raw_products', batch_id, ingestion_timestamp, texts FROM typed_products
    UNION ALL SELECT 'raw_orders', batch_id, ingestion_timestamp, texts FROM typed_orders
    UNION ALL SELECT 'raw_order_items', batch_id, ingestion_timestamp, texts FROM typed_order_items
    UNION ALL SELECT 'raw_returns', batch_id, ingestion_timestamp, texts FROM typed_returns
    UNION ALL SELECT 'raw_stores', batch_id, ingestion_timestamp, texts FROM typed_stores
    UNION ALL
    SELECT
        'raw_sales_targets', batch_id, ingestion_timestamp,
        [coalesce(text, '') FOR text IN [*COLUMNS(* EXCLUDE ingestion_timestamp)]]
    FROM raw_sales_targets
), ranked AS (
    -- The last three texts of a row are its file, system and batch.
    SELECT
        *,
        row_number() OVER (PARTITION BY table_name, texts[:-4] ORDER BY ingestion_timestamp DESC, batch_id DESC)
            AS place
    FROM every_row
)
SELECT
    table_name,
    batch_id,
    count(*) AS rows_before,
    count(*) FILTER (place = 1) AS rows_kept,
    count(*) FILTER (place > 1) AS rows_archived
FROM ranked
GROUP BY ALL
