WITH typed AS (
    SELECT
        *,
        if(date_key // 100 = min(date_key // 100) OVER (PARTITION BY customer_id), 'new', 'returning') AS customer_type
    FROM dated_sales
)
SELECT
    year, month, customer_type,
    count(DISTINCT customer_id) AS customer_count,
    count(DISTINCT order_id) AS order_count,
    sum(net_amount)::DECIMAL(20, 2) AS revenue
FROM typed
GROUP BY ALL
