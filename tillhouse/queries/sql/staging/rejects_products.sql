WITH found (batch_id, record_key, rejection_reason, payload) AS (
    SELECT
        batch_id, product_id, 'list_price is negative',
        to_json(struct_pack(product_id, list_price := written.list_price))
    FROM typed_products WHERE list_price < 0
    UNION ALL
    SELECT
        batch_id, product_id, 'unit_cost is negative',
        to_json(struct_pack(product_id, unit_cost := written.unit_cost))
    FROM typed_products WHERE unit_cost < 0
    UNION ALL
    SELECT batch_id, product_id, 'category is NULL', to_json(struct_pack(product_id))
    FROM typed_products WHERE category IS NULL
)
SELECT batch_id, 'RAW.PRODUCTS' AS source_table, record_key, rejection_reason, payload::VARCHAR AS record_payload
FROM found
