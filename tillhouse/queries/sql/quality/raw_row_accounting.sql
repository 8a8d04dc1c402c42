WITH judged (feed, batch_id, is_rejected) AS (
    SELECT 'customers', batch_id, customer_id IS NULL OR NOT has_valid_email FROM typed_customers
    UNION ALL
    SELECT 'products', batch_id, list_price < 0 OR unit_cost < 0 OR category IS NULL FROM typed_products
    UNION ALL
    SELECT
        'orders', batch_id,
        order_date > DATE '2026-06-30' OR currency NOT IN ('USD', 'EUR', 'GBP')
            OR (customer_id IN (SELECT customer_id FROM stage_customers)) IS NOT TRUE
    FROM typed_orders
    UNION ALL
    SELECT
        'order_items', batch_id,
        quantity <= 0 OR unit_price < 0 OR (order_id IN (SELECT order_id FROM stage_orders)) IS NOT TRUE
            OR (product_id IN (SELECT product_id FROM stage_products)) IS NOT TRUE
    FROM typed_order_items
    UNION ALL
    SELECT
        'returns', batch_id,
        return_quantity <= 0 OR refund_amount < 0
            OR (order_item_id IN (SELECT order_item_id FROM stage_order_items)) IS NOT TRUE
    FROM typed_returns
), marks AS (
    SELECT feed, batch_id, if(is_rejected, 'rejected', 'passed') AS mark FROM judged
    UNION ALL SELECT 'customers', batch_id, 'valid' FROM valid_customers
    UNION ALL SELECT 'products', batch_id, 'valid' FROM valid_products
    UNION ALL SELECT 'orders', batch_id, 'valid' FROM valid_orders
    UNION ALL SELECT 'order_items', batch_id, 'valid' FROM valid_order_items
    UNION ALL SELECT 'returns', batch_id, 'valid' FROM valid_returns
    UNION ALL SELECT 'customers', batch_id, 'chosen' FROM stage_customers
    UNION ALL SELECT 'products', batch_id, 'chosen' FROM stage_products
    UNION ALL SELECT 'orders', batch_id, 'chosen' FROM stage_orders
    UNION ALL SELECT 'order_items', batch_id, 'chosen' FROM stage_order_items
    UNION ALL SELECT 'returns', batch_id, 'chosen' FROM stage_returns
)
SELECT
    feed, batch_id,
    count(*) FILTER (mark IN ('rejected', 'passed')) AS raw_rows,
    count(*) FILTER (mark = 'chosen') AS loaded,
    count(*) FILTER (mark = 'valid') - loaded AS superseded,
    count(*) FILTER (mark = 'rejected') AS rejected,
    raw_rows - loaded - superseded - rejected AS dropped
FROM marks
GROUP BY feed, batch_id
