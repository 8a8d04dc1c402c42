WITH found (batch_id, record_key, rejection_reason, payload) AS (
    SELECT
        batch_id, order_item_id, 'quantity is <= 0',
        to_json(struct_pack(order_item_id, quantity := written.quantity))
    FROM typed_order_items WHERE quantity <= 0
    UNION ALL
    SELECT
        batch_id, order_item_id, 'unit_price is negative',
        to_json(struct_pack(order_item_id, unit_price := written.unit_price))
    FROM typed_order_items WHERE unit_price < 0
    UNION ALL
    SELECT batch_id, order_item_id, 'order_id not found in ORDERS_CLEAN', to_json(struct_pack(order_item_id, order_id))
    FROM typed_order_items ANTI JOIN valid_orders USING (order_id)
    UNION ALL
    SELECT
        batch_id, order_item_id, 'product_id not found in PRODUCTS_CLEAN',
        to_json(struct_pack(order_item_id, product_id))
    FROM typed_order_items ANTI JOIN valid_products USING (product_id)
)
SELECT batch_id, 'RAW.ORDER_ITEMS' AS source_table, record_key, rejection_reason, payload::VARCHAR AS record_payload
FROM found
