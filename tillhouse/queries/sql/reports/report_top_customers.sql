SELECT
    (row_number() OVER (ORDER BY lifetime_value DESC, customer_id))::INTEGER AS position,
    customer_id, first_name, last_name, customer_segment,
    lifetime_value, total_orders, average_order_value, last_order_date, preferred_category, return_rate
FROM mart_customer_360 JOIN stage_customers USING (customer_id)
WHERE lifetime_value IS NOT NULL
QUALIFY position <= 10
