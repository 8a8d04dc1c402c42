WITH codes (dimension, code, description, surrogate_key) AS (
    VALUES
        ('channel', 'WEB', 'Website', 1::BIGINT),
        ('channel', 'MOBILE', 'Mobile App', 2),
        ('channel', 'STORE', 'Physical Store', 3),
        ('channel', 'PARTNER', 'Partner Marketplace', 4),
        ('status', 'PLACED', 'Order placed by customer', 1),
        ('status', 'SHIPPED', 'Order shipped to customer', 2),
        ('status', 'DELIVERED', 'Order delivered successfully', 3),
        ('status', 'CANCELLED', 'Order cancelled before fulfillment', 4),
        ('status', 'RETURNED', 'Order returned by customer', 5)
)
SELECT *, (SELECT count(*) FROM raw_orders WHERE code = if(dimension = 'status', order_status, 'WEB')) AS order_rows
FROM codes
