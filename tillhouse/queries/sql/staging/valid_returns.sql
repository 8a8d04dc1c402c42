SELECT * FROM typed_returns SEMI JOIN valid_order_items USING (order_item_id)
WHERE return_id IS NOT NULL AND return_quantity > 0 AND refund_amount >= 0
