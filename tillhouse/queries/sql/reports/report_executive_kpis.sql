SELECT
    sum(gross_amount)::DECIMAL(20, 2) AS gross_sales,
    sum(net_amount)::DECIMAL(20, 2) AS net_sales,
    sum(profit_amount)::DECIMAL(20, 2) AS profit,
    sum(quantity)::BIGINT AS units_sold,
    (SELECT sum(refund_amount) FROM return_rows)::DECIMAL(20, 2) AS refunds,
    count(DISTINCT order_id) AS order_count,
    count(DISTINCT customer_id) AS customer_count,
    (round(100 * net_sales / nullif(order_count, 0)) / 100)::DECIMAL(20, 2) AS average_order_value,
    (round(1000000 * profit / nullif(100 * net_sales, 0)) / 100)::DECIMAL(20, 2) AS profit_margin
FROM sales_rows
