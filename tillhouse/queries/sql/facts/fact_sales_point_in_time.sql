WITH costed AS (
    SELECT
        *,
        strptime(date_key::VARCHAR, '%Y%m%d')::DATE AS sold_on,
        try_cast(quantity * unit_cost::DECIMAL(28, 2) AS DECIMAL(14, 2)) AS cost_then
    FROM sales_rows JOIN product_history_backfill USING (product_id)
    WHERE (version = 1 OR effective_from <= sold_on) AND (is_current = 1 OR sold_on <= effective_to)
)
SELECT
    order_item_id, product_id, date_key,
    version AS product_version,
    sold_on < effective_from AS before_first_version,
    category, unit_cost,
    cost_then AS cost_amount,
    try_cast(net_amount - cost_then AS DECIMAL(14, 2)) AS profit_amount,
    try_cast(costed.cost_amount - cost_then AS DECIMAL(14, 2)) AS cost_restatement
FROM costed
