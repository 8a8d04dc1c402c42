WITH order_fates AS (
    SELECT
        order_id,
        true AS is_clean,
        CASE
            WHEN (store_id IN (SELECT store_id FROM store_rows)) IS NOT TRUE THEN 'unknown store'
            WHEN (order_status IN ('PLACED', 'SHIPPED', 'DELIVERED', 'CANCELLED', 'RETURNED')) IS NOT TRUE
                THEN 'unknown status'
            WHEN year(order_date) NOT BETWEEN 2018 AND 2027 THEN 'outside the calendar'
            ELSE 'reported'
        END AS order_fate
    FROM stage_orders
    UNION ALL (
        SELECT DISTINCT ON (order_id)
            order_id,
            false,
            CASE
                WHEN (customer_id IN (SELECT customer_id FROM stage_customers)) IS NOT TRUE
                    THEN 'customer missing or invalid'
                WHEN (order_date <= DATE '2026-06-30') IS NOT TRUE THEN 'bad order date'
                ELSE 'bad currency'
            END AS fault
        FROM typed_orders ANTI JOIN stage_orders USING (order_id)
        ORDER BY ingestion_timestamp DESC, fault DESC
    )
), judged AS (
    SELECT
        *,
        CASE
            WHEN (quantity > 0) IS NOT TRUE THEN 'bad quantity'
            WHEN (unit_price >= 0) IS NOT TRUE THEN 'bad price'
            WHEN (product_id IN (SELECT product_id FROM stage_products)) IS NOT TRUE THEN 'product missing or invalid'
            WHEN order_fate IS NULL THEN 'order missing'
        END AS line_fault
    FROM typed_order_items LEFT JOIN order_fates USING (order_id)
    WHERE order_item_id IS NOT NULL
), lines AS (
    SELECT DISTINCT ON (order_item_id) * FROM judged
    ORDER BY (line_fault IS NULL AND is_clean) DESC, ingestion_timestamp DESC, texts DESC
)
SELECT
    coalesce(line_fault, order_fate) AS fate,
    count(*) AS line_count,
    try_cast(sum(quantity * unit_price::DECIMAL(28, 2)) AS DECIMAL(20, 2)) AS gross_amount
FROM lines
GROUP BY fate
