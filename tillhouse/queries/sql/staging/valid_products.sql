SELECT * FROM typed_products
WHERE product_id IS NOT NULL AND category IS NOT NULL AND list_price >= 0 AND unit_cost >= 0
