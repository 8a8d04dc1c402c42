SELECT * FROM typed_orders SEMI JOIN valid_customers USING (customer_id)
WHERE order_id IS NOT NULL AND order_date <= DATE '2026-06-30' AND currency IN ('USD', 'EUR', 'GBP')
