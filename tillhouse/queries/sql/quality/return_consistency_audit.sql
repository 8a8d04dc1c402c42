WITH returned AS (
    SELECT
        order_item_id, order_id, quantity,
        try_cast(quantity * unit_price::DECIMAL(28, 2) - discount_amount + tax_amount AS DECIMAL(20, 2)) AS paid,
        count(*) AS return_count,
        sum(return_quantity)::BIGINT AS returned_quantity,
        sum(refund_amount)::DECIMAL(20, 2) AS refunded,
        coalesce(bool_or(return_date < order_date), false) AS returned_early
    FROM stage_returns JOIN stage_order_items USING (order_item_id) JOIN stage_orders USING (order_id)
    GROUP BY ALL
)
SELECT
    * EXCLUDE returned_early,
    returned_quantity > quantity AS over_returned,
    coalesce(refunded > paid, false) AS over_refunded,
    returned_early
FROM returned
WHERE over_returned OR over_refunded OR returned_early
