WITH bought AS (
    SELECT
        customer_id,
        sum(net_amount)::DECIMAL(20, 2) AS spent,
        count(DISTINCT order_id) AS total_orders,
        min(sales_date) AS first_order_date,
        max(sales_date) AS last_order_date,
        sum(quantity) AS units
    FROM dated_sales
    GROUP BY ALL
), preferred AS (
    SELECT DISTINCT ON (customer_id) customer_id, category AS preferred_category
    FROM sales_rows JOIN stage_products USING (product_id)
    GROUP BY customer_id, category
    ORDER BY sum(net_amount) DESC NULLS FIRST, category
), returned AS (
    SELECT customer_id, sum(return_quantity) AS units_back FROM return_rows GROUP BY ALL
)
SELECT
    customer_id,
    spent AS lifetime_value,
    total_orders,
    spent AS total_spent,
    (round(100 * spent / total_orders) / 100)::DECIMAL(20, 2) AS average_order_value,
    first_order_date, last_order_date, preferred_category,
    (round(10000 * coalesce(units_back, 0) / units) / 100)::DECIMAL(20, 2) AS return_rate
FROM bought JOIN preferred USING (customer_id) LEFT JOIN returned USING (customer_id)
