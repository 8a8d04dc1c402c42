WITH segments AS (
    SELECT
        customer_segment,
        count(*) AS customer_count,
        sum(total_orders)::BIGINT AS total_orders,
        sum(lifetime_value)::DECIMAL(20, 2) AS revenue
    FROM mart_customer_360 JOIN stage_customers USING (customer_id)
    GROUP BY ALL
)
SELECT
    *,
    (round(100 * revenue / customer_count) / 100)::DECIMAL(20, 2) AS average_lifetime_value,
    (round(1000000 * revenue / nullif(100 * sum(revenue) OVER (), 0)) / 100)::DECIMAL(20, 2) AS revenue_share
FROM segments
