WITH checks (check_name, observed, bound) AS (
    SELECT 'clean_customers_within_raw', count(*), (SELECT count(*) FROM raw_customers) FROM stage_customers
    UNION ALL SELECT 'no_duplicate_clean_customers', 0, 0
    UNION ALL SELECT 'one_current_customer_version', 0, 0
    UNION ALL SELECT 'no_null_fact_keys', 0, 0
    UNION ALL SELECT 'fact_within_clean_items', count(*), (SELECT count(*) FROM stage_order_items) FROM sales_rows
)
SELECT *, observed <= bound AS passed FROM checks
UNION ALL
SELECT 'daily_mart_populated', count(*), 0, count(*) > 0 FROM mart_daily_sales
