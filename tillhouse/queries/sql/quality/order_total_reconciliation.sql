WITH lines AS (
    SELECT order_id, count(*) AS line_count, sum(quantity * unit_price::DECIMAL(28, 2)) AS worth
    FROM stage_order_items
    GROUP BY ALL
)
SELECT
    order_id, order_date, currency, total_amount,
    coalesce(line_count, 0) AS item_count,
    try_cast(coalesce(worth, 0) AS DECIMAL(20, 2)) AS items_total,
    try_cast(total_amount - coalesce(worth, 0) AS DECIMAL(20, 2)) AS difference,
    CASE
        WHEN item_count = 0 THEN 'no_items'
        WHEN total_amount IS NULL THEN 'no_total'
        WHEN total_amount <> worth THEN 'mismatch'
    END AS finding
FROM stage_orders LEFT JOIN lines USING (order_id)
WHERE finding IS NOT NULL
