SELECT
    person_id,
    account_count,
    count(*) AS buying_accounts,
    sum(lifetime_value)::DECIMAL(20, 2) AS lifetime_value,
    sum(total_orders)::BIGINT AS total_orders,
    min(first_order_date) AS first_order_date,
    max(last_order_date) AS last_order_date
FROM mart_customer_360 JOIN customer_identity_resolution USING (customer_id)
GROUP BY person_id, account_count
