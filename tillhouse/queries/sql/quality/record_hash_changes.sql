WITH texts AS (
    SELECT
        nullif(COLUMNS(* EXCLUDE (source_file, source_system, ingestion_timestamp, batch_id)), ''),
        ingestion_timestamp, batch_id
    FROM raw_order_items
), hashed AS (
    SELECT
        order_item_id, ingestion_timestamp, batch_id,
        sha256(to_json(struct_pack(
            discount_amount, order_id, order_item_id, product_id, quantity, tax_amount, unit_price
        ))::VARCHAR) AS record_hash
    FROM texts
)
SELECT
    *,
    CASE
        WHEN ingestion_timestamp > min(ingestion_timestamp) OVER (PARTITION BY record_hash) THEN 'resent'
        WHEN order_item_id IS NULL THEN 'new'
        WHEN ingestion_timestamp > min(ingestion_timestamp) OVER (PARTITION BY order_item_id) THEN 'changed'
        ELSE 'new'
    END AS change_type
FROM hashed
