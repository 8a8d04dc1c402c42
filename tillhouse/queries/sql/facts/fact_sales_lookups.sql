SELECT 'store' AS lookup, count(*) AS line_count, sum(net_amount)::DECIMAL(20, 2) AS net_amount
FROM sales_rows WHERE store_id = 'STORE0005'
UNION ALL
SELECT 'customer', count(*), sum(net_amount)::DECIMAL(20, 2)
FROM sales_rows WHERE customer_id = 'CUST000000001' AND date_key BETWEEN 20250101 AND 20251231
UNION ALL
SELECT 'product', count(*), sum(net_amount)::DECIMAL(20, 2)
FROM sales_rows WHERE product_id = 'PROD000000001' AND date_key BETWEEN 20251201 AND 20251231
