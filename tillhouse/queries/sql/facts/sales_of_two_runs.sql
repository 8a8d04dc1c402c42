-- The lines that a build at the end of 2025 (run 1) and a build over all rows (run 2) derive.
WITH runs (run, until, today) AS (
    VALUES (1, TIMESTAMP '2026-01-01', DATE '2025-12-31'), (2, TIMESTAMP 'infinity', DATE '2026-06-30')
), seen_customers AS (
    SELECT run, customer_id FROM valid_customers JOIN runs ON ingestion_timestamp < until
), seen_stores AS (
    SELECT run, store_id FROM typed_stores JOIN runs ON ingestion_timestamp < until
), seen_products AS (
    SELECT DISTINCT ON (run, product_id)
        run, product_id, unit_cost,
        struct_pack(product_name, category, subcategory, brand, unit_cost, list_price) AS tracked
    FROM valid_products JOIN runs ON ingestion_timestamp < until
    ORDER BY updated_at DESC NULLS FIRST, ingestion_timestamp DESC, texts DESC
), versioned_products AS (
    SELECT
        *,
        if(tracked IS DISTINCT FROM first_value(tracked) OVER (PARTITION BY product_id ORDER BY run), 2, 1)
            AS product_version
    FROM seen_products
), seen_orders AS (
    SELECT DISTINCT ON (run, order_id) run, order_id, customer_id, store_id, order_date, order_status
    FROM valid_orders JOIN runs ON ingestion_timestamp < until AND order_date <= today
    SEMI JOIN seen_customers USING (run, customer_id)
    ORDER BY updated_at DESC NULLS FIRST, ingestion_timestamp DESC, texts DESC
), seen_lines AS (
    SELECT DISTINCT ON (run, order_item_id) *
    FROM valid_order_items JOIN runs ON ingestion_timestamp < until
    JOIN seen_orders USING (run, order_id)
    JOIN versioned_products USING (run, product_id)
    ORDER BY ingestion_timestamp DESC, texts DESC
)
SELECT
    run, order_item_id, order_id,
    strftime(order_date, '%Y%m%d')::INTEGER AS date_key,
    customer_id, product_id, product_version, store_id,
    order_status AS status_code,
    quantity,
    try_cast(quantity * unit_price::DECIMAL(28, 2) AS DECIMAL(14, 2)) AS gross_amount,
    try_cast(gross_amount - discount_amount + tax_amount AS DECIMAL(14, 2)) AS net_amount,
    try_cast(quantity * unit_cost::DECIMAL(28, 2) AS DECIMAL(14, 2)) AS cost_amount,
    try_cast(net_amount - cost_amount AS DECIMAL(14, 2)) AS profit_amount
FROM seen_lines SEMI JOIN seen_stores USING (run, store_id)
WHERE order_status IN ('PLACED', 'SHIPPED', 'DELIVERED', 'CANCELLED', 'RETURNED')
