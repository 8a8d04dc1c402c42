SELECT
    CASE grouping(region, store_id) WHEN 0 THEN 'store' WHEN 1 THEN 'region' ELSE 'total' END AS level,
    region, store_id,
    sum(net_amount)::DECIMAL(20, 2) AS revenue,
    sum(profit_amount)::DECIMAL(20, 2) AS profit,
    count(DISTINCT order_id) AS order_count,
    count(DISTINCT customer_id) AS customer_count,
    (round(1000000 * profit / nullif(100 * revenue, 0)) / 100)::DECIMAL(20, 2) AS profit_margin
FROM sales_rows JOIN store_rows USING (store_id)
GROUP BY ROLLUP (region, store_id)
