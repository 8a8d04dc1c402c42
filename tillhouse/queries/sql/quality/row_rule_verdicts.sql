WITH judged (rule_name, text, holds) AS (
    SELECT 'is_valid_email', email, has_valid_email FROM typed_customers
    UNION ALL SELECT 'is_known_currency', currency, currency IN ('USD', 'EUR', 'GBP') FROM typed_orders
    UNION ALL SELECT 'is_future_date', written.order_date, order_date > DATE '2026-06-30' FROM typed_orders
    UNION ALL SELECT 'is_non_negative', written.unit_price, unit_price >= 0 FROM typed_order_items
    UNION ALL SELECT 'is_positive_quantity', written.quantity, quantity > 0 FROM typed_order_items
)
SELECT rule_name, nullif(text, '') AS raw_value, coalesce(holds, false) AS verdict, count(*) AS row_count
FROM judged
GROUP BY ALL
