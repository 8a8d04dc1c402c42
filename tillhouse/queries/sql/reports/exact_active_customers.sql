SELECT
    ['store_month', 'store', 'month', 'total'][grouping(store_id, order_month) + 1] AS level,
    store_id, order_month,
    count(*) AS order_rows,
    count(DISTINCT customer_id) AS customers
FROM (SELECT *, date_trunc('month', order_date)::DATE AS order_month FROM typed_orders)
WHERE customer_id IS NOT NULL AND store_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY CUBE (store_id, order_month)
HAVING order_rows > 0
