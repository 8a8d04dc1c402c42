WITH returned AS (
    SELECT order_item_id, sum(return_quantity) AS units, sum(refund_amount) AS refunded FROM return_rows GROUP BY ALL
)
SELECT
    year, month, product_id,
    sum(quantity)::BIGINT AS units_sold,
    sum(least(coalesce(units, 0), quantity))::BIGINT AS units_returned,
    coalesce(sum(refunded), 0)::DECIMAL(20, 2) AS refunds,
    (round(10000 * units_returned / units_sold) / 100)::DECIMAL(5, 2) AS return_rate
FROM dated_sales LEFT JOIN returned USING (order_item_id)
GROUP BY year, month, product_id
