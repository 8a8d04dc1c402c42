-- One row per raw quality rule and raw row that it checks.
SELECT
    'RAW.CUSTOMERS' AS table_name, 'customer_id_not_null' AS rule_name, customer_id IS NULL AS fails,
    batch_id, ingestion_timestamp
FROM typed_customers
UNION ALL
SELECT 'RAW.CUSTOMERS', 'email_valid_format', NOT has_valid_email, batch_id, ingestion_timestamp
FROM typed_customers WHERE customer_id IS NOT NULL
UNION ALL
SELECT 'RAW.PRODUCTS', 'list_price_non_negative', list_price < 0, batch_id, ingestion_timestamp FROM typed_products
UNION ALL
SELECT 'RAW.PRODUCTS', 'unit_cost_non_negative', unit_cost < 0, batch_id, ingestion_timestamp FROM typed_products
UNION ALL
SELECT 'RAW.PRODUCTS', 'category_not_null', category IS NULL, batch_id, ingestion_timestamp FROM typed_products
UNION ALL
SELECT 'RAW.ORDER_ITEMS', 'quantity_positive', quantity <= 0, batch_id, ingestion_timestamp FROM typed_order_items
UNION ALL
SELECT 'RAW.ORDERS', 'order_date_not_in_future', order_date > DATE '2026-06-30', batch_id, ingestion_timestamp
FROM typed_orders
