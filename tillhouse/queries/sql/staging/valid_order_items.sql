SELECT * FROM typed_order_items SEMI JOIN valid_orders USING (order_id) SEMI JOIN valid_products USING (product_id)
WHERE order_item_id IS NOT NULL AND quantity > 0 AND unit_price >= 0
