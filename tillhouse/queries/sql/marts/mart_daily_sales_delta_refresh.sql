WITH states AS (
    SELECT 'old' AS state, * FROM sales_of_two_runs WHERE run = 1
    UNION ALL
    SELECT 'new', * FROM sales_of_two_runs QUALIFY run = max(run) OVER (PARTITION BY order_item_id)
), marts AS (
    SELECT
        state, date_key, store_id,
        struct_pack(
            gross_sales := sum(gross_amount)::DECIMAL(20, 2),
            net_sales := sum(net_amount)::DECIMAL(20, 2),
            profit := sum(profit_amount)::DECIMAL(20, 2),
            order_count := count(DISTINCT order_id),
            customer_count := count(DISTINCT customer_id),
            units_sold := sum(quantity)::BIGINT
        ) AS measures
    FROM states
    WHERE date_key BETWEEN 20180101 AND 20271231
    GROUP BY state, date_key, store_id
)
SELECT
    strptime(date_key::VARCHAR, '%Y%m%d')::DATE AS sales_date,
    store_id,
    CASE WHEN earlier.state IS NULL THEN 'insert' WHEN later.state IS NULL THEN 'delete' ELSE 'update' END AS change,
    unnest(later.measures),
    earlier.measures.net_sales AS old_net_sales,
    earlier.measures.profit AS old_profit
FROM (FROM marts WHERE state = 'old') earlier
FULL JOIN (FROM marts WHERE state = 'new') later USING (date_key, store_id)
WHERE earlier.measures IS DISTINCT FROM later.measures
