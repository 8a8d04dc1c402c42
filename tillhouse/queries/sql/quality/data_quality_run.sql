WITH outcomes AS (
    SELECT rule_name, fails FROM raw_rule_outcomes
    UNION ALL SELECT 'one_current_version_per_customer', sum(is_current) > 1 FROM customer_versions GROUP BY customer_id
    UNION ALL
    SELECT 'effective_to_gte_effective_from', effective_to < effective_from FROM customer_versions WHERE is_current = 0
    UNION ALL
    SELECT 'product_business_key_unique', count(*) > 1 FROM product_versions WHERE is_current = 1 GROUP BY product_id
    UNION ALL SELECT 'net_amount_non_negative', net_amount < 0 FROM sales_rows
    UNION ALL SELECT 'order_item_not_duplicated', count(*) > 1 FROM sales_rows GROUP BY order_item_id
), rules (table_name, rule_name) AS (
    SELECT 'RAW.CUSTOMERS', unnest(['customer_id_not_null', 'email_valid_format'])
    UNION ALL SELECT 'RAW.PRODUCTS', unnest(['list_price_non_negative', 'unit_cost_non_negative', 'category_not_null'])
    UNION ALL SELECT 'RAW.ORDER_ITEMS', 'quantity_positive'
    UNION ALL SELECT 'RAW.ORDERS', 'order_date_not_in_future'
    UNION ALL SELECT 'DWH.DIM_CUSTOMER', unnest(['one_current_version_per_customer', 'effective_to_gte_effective_from'])
    UNION ALL SELECT 'DWH.DIM_PRODUCT', 'product_business_key_unique'
    UNION ALL SELECT 'DWH.FACT_SALES', unnest(['net_amount_non_negative', 'order_item_not_duplicated'])
)
SELECT
    table_name,
    rules.rule_name,
    count(outcomes.rule_name) AS records_checked,
    count(*) FILTER (fails) AS records_failed,
    coalesce(round(10000 * records_failed / nullif(records_checked, 0)) / 100, 0)::DECIMAL(5, 2) AS failure_percentage,
    if(records_failed = 0, 'PASS', 'FAIL') AS status
FROM rules LEFT JOIN outcomes USING (rule_name)
GROUP BY table_name, rules.rule_name
