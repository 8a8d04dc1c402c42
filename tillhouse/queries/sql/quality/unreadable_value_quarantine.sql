WITH cells (table_name, record_key, batch_id, cell) AS (
    SELECT 'raw_customers', customer_id, batch_id, unnest([
        ['registration_date', 'date', written.registration_date, registration_date::VARCHAR],
        ['updated_at', 'time', written.updated_at, updated_at::VARCHAR]
    ]) FROM typed_customers
    UNION ALL
    SELECT 'raw_products', product_id, batch_id, unnest([
        ['unit_cost', 'amount', written.unit_cost, unit_cost::VARCHAR],
        ['list_price', 'amount', written.list_price, list_price::VARCHAR],
        ['updated_at', 'time', written.updated_at, updated_at::VARCHAR]
    ]) FROM typed_products
    UNION ALL
    SELECT 'raw_orders', order_id, batch_id, unnest([
        ['order_date', 'date', written.order_date, order_date::VARCHAR],
        ['total_amount', 'amount', written.total_amount, total_amount::VARCHAR],
        ['created_at', 'time', written.created_at, created_at::VARCHAR],
        ['updated_at', 'time', written.updated_at, updated_at::VARCHAR]
    ]) FROM typed_orders
    UNION ALL
    SELECT 'raw_order_items', order_item_id, batch_id, unnest([
        ['quantity', 'integer', written.quantity, quantity::VARCHAR],
        ['unit_price', 'amount', written.unit_price, unit_price::VARCHAR],
        ['discount_amount', 'amount', written.discount_amount, discount_amount::VARCHAR],
        ['tax_amount', 'amount', written.tax_amount, tax_amount::VARCHAR]
    ]) FROM typed_order_items
    UNION ALL
    SELECT 'raw_returns', return_id, batch_id, unnest([
        ['return_date', 'date', written.return_date, return_date::VARCHAR],
        ['return_quantity', 'integer', written.return_quantity, return_quantity::VARCHAR],
        ['refund_amount', 'amount', written.refund_amount, refund_amount::VARCHAR]
    ]) FROM typed_returns
    UNION ALL
    SELECT 'raw_stores', store_id, batch_id, ['opening_date', 'date', written.opening_date, opening_date::VARCHAR]
    FROM typed_stores
    UNION ALL
    SELECT 'raw_sales_targets', store_id, batch_id, unnest([
        ['sales_target', 'amount', written.sales_target, sales_target::VARCHAR],
        ['profit_target', 'amount', written.profit_target, profit_target::VARCHAR]
    ]) FROM typed_sales_targets
)
SELECT table_name, cell[1] AS column_name, cell[2] AS expected_type, record_key, cell[3] AS raw_value, batch_id
FROM cells
WHERE raw_value <> '' AND cell[4] IS NULL
