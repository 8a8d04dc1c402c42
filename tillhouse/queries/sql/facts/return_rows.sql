SELECT
    return_id,
    order_item_id,
    strftime(return_date, '%Y%m%d')::INTEGER AS return_date_key,
    customer_id, product_id, store_id, return_quantity, refund_amount, return_reason,
    returned.batch_id
FROM stage_returns returned
JOIN stage_order_items USING (order_item_id)
JOIN stage_orders USING (order_id)
SEMI JOIN store_rows USING (store_id)
