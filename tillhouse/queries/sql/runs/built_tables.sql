-- What a first build stores in each table, and the rejects that loading it gives.
SELECT
    'customers_clean' AS table_name, count(*) AS row_count, NULL::DECIMAL(38, 2) AS control_total,
    (SELECT count(*) FROM rejects_customers) AS reject_count
FROM stage_customers
UNION ALL SELECT 'products_clean', count(*), NULL, (SELECT count(*) FROM rejects_products) FROM stage_products
UNION ALL
SELECT 'orders_clean', count(*), coalesce(sum(total_amount), 0), (SELECT count(*) FROM rejects_orders) FROM stage_orders
UNION ALL SELECT 'order_items_clean', count(*), NULL, (SELECT count(*) FROM rejects_order_items) FROM stage_order_items
UNION ALL SELECT 'returns_clean', count(*), NULL, (SELECT count(*) FROM rejects_returns) FROM stage_returns
UNION ALL SELECT 'dim_store', count(*), NULL, 0 FROM store_rows
UNION ALL SELECT 'dim_customer', count(*), NULL, 0 FROM stage_customers
UNION ALL SELECT 'dim_product', count(*), NULL, 0 FROM stage_products
UNION ALL SELECT 'fact_sales', count(*), coalesce(sum(net_amount), 0), 0 FROM sales_rows
UNION ALL SELECT 'fact_returns', count(*), coalesce(sum(refund_amount), 0), 0 FROM return_rows
UNION ALL SELECT 'fact_sales_target', count(*), coalesce(sum(sales_target), 0), 0 FROM target_rows
