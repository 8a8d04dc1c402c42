-- One whole build for the end of every month, set against today's lines.
WITH months AS (
    SELECT start::DATE AS sales_month, start + INTERVAL 1 MONTH AS until
    FROM generate_series(DATE '2021-01-01', DATE '2026-06-01', INTERVAL 1 MONTH) AS starts (start)
), seen_customers AS (
    SELECT sales_month, customer_id FROM valid_customers JOIN months ON ingestion_timestamp < until
), seen_products AS (
    SELECT sales_month, product_id FROM valid_products JOIN months ON ingestion_timestamp < until
), seen_stores AS (
    SELECT sales_month, store_id FROM typed_stores JOIN months ON ingestion_timestamp < until
), seen_orders AS (
    SELECT DISTINCT ON (sales_month, order_id) sales_month, order_id, store_id, order_date, order_status
    FROM valid_orders JOIN months ON ingestion_timestamp < until AND order_date < until
    SEMI JOIN seen_customers USING (sales_month, customer_id)
    ORDER BY updated_at DESC NULLS FIRST, ingestion_timestamp DESC, texts DESC
), seen_lines AS (
    SELECT DISTINCT ON (sales_month, order_item_id)
        *, try_cast(quantity * unit_price::DECIMAL(28, 2) AS DECIMAL(14, 2)) AS gross_amount
    FROM valid_order_items JOIN months ON ingestion_timestamp < until
    JOIN seen_orders USING (sales_month, order_id)
    SEMI JOIN seen_products USING (sales_month, product_id)
    ORDER BY ingestion_timestamp DESC, texts DESC
), at_close AS (
    SELECT
        sales_month, store_id, order_item_id,
        coalesce(try_cast(gross_amount - discount_amount + tax_amount AS DECIMAL(14, 2)), 0) AS closed
    FROM seen_lines SEMI JOIN seen_stores USING (sales_month, store_id)
    WHERE order_date >= sales_month AND order_status IN ('PLACED', 'SHIPPED', 'DELIVERED', 'CANCELLED', 'RETURNED')
), at_present AS (
    SELECT sales_month, store_id, order_item_id, coalesce(net_amount, 0) AS present
    FROM sales_rows JOIN months ON date_key // 100 = year(sales_month) * 100 + month(sales_month)
)
SELECT
    sales_month,
    store_id,
    coalesce(sum(closed), 0)::DECIMAL(20, 2) AS closing_sales,
    coalesce(sum(present) FILTER (closed IS NULL), 0)::DECIMAL(20, 2) AS added_sales,
    coalesce(sum(closed) FILTER (present IS NULL), 0)::DECIMAL(20, 2) AS removed_sales,
    coalesce(sum(present - closed), 0)::DECIMAL(20, 2) AS corrected_sales,
    coalesce(sum(present), 0)::DECIMAL(20, 2) AS current_sales
FROM at_close FULL JOIN at_present USING (sales_month, store_id, order_item_id)
GROUP BY ALL
