WITH totals (mart_name, row_count, sales) AS (
    SELECT 'mart_daily_sales', count(*), sum(net_sales) FROM mart_daily_sales
    UNION ALL SELECT 'mart_monthly_product', count(*), sum(revenue) FROM mart_monthly_product
    UNION ALL SELECT 'mart_customer_360', count(*), sum(lifetime_value) FROM mart_customer_360
    UNION ALL SELECT 'mart_store_target', count(*), sum(actual_sales) FROM mart_store_target
)
SELECT mart_name, row_count, coalesce(sales, 0)::DECIMAL(20, 2) AS sales_total FROM totals
