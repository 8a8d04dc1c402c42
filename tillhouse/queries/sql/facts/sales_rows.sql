SELECT
    order_item_id,
    order_id,
    strftime(order_date, '%Y%m%d')::INTEGER AS date_key,
    customer_id, product_id, store_id,
    'WEB' AS channel_code,
    order_status AS status_code,
    quantity, unit_price,
    try_cast(quantity * unit_price::DECIMAL(28, 2) AS DECIMAL(14, 2)) AS gross_amount,
    item.discount_amount::DECIMAL(14, 2) AS discount_amount,
    item.tax_amount::DECIMAL(14, 2) AS tax_amount,
    try_cast(gross_amount - item.discount_amount + item.tax_amount AS DECIMAL(14, 2)) AS net_amount,
    try_cast(quantity * unit_cost::DECIMAL(28, 2) AS DECIMAL(14, 2)) AS cost_amount,
    try_cast(net_amount - cost_amount AS DECIMAL(14, 2)) AS profit_amount,
    item.batch_id
FROM stage_order_items item
JOIN stage_orders USING (order_id)
JOIN stage_products USING (product_id)
SEMI JOIN store_rows USING (store_id)
WHERE order_status IN ('PLACED', 'SHIPPED', 'DELIVERED', 'CANCELLED', 'RETURNED')
