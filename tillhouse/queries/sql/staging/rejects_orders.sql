WITH found (batch_id, record_key, rejection_reason, payload) AS (
    SELECT batch_id, order_id, 'customer_id is NULL', to_json(struct_pack(order_id))
    FROM typed_orders WHERE customer_id IS NULL
    UNION ALL
    SELECT
        batch_id, order_id, 'order_date is in the future',
        to_json(struct_pack(order_id, order_date := written.order_date))
    FROM typed_orders WHERE order_date > DATE '2026-06-30'
    UNION ALL
    SELECT batch_id, order_id, 'unknown currency', to_json(struct_pack(order_id, currency))
    FROM typed_orders WHERE currency NOT IN ('USD', 'EUR', 'GBP')
    UNION ALL
    SELECT batch_id, order_id, 'customer_id not found in CUSTOMERS_CLEAN', to_json(struct_pack(order_id, customer_id))
    FROM typed_orders ANTI JOIN valid_customers USING (customer_id) WHERE customer_id IS NOT NULL
)
SELECT batch_id, 'RAW.ORDERS' AS source_table, record_key, rejection_reason, payload::VARCHAR AS record_payload
FROM found
