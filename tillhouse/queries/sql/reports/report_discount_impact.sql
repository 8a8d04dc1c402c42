SELECT
    category,
    CASE
        WHEN discount_amount IS NULL OR gross_amount IS NULL THEN 'unknown'
        WHEN discount_amount <= 0 THEN 'none'
        WHEN 10 * discount_amount <= gross_amount THEN 'light'
        WHEN 4 * discount_amount <= gross_amount THEN 'medium'
        ELSE 'deep'
    END AS discount_band,
    count(*) AS line_count,
    sum(quantity)::BIGINT AS units_sold,
    sum(gross_amount)::DECIMAL(20, 2) AS gross_sales,
    sum(discount_amount)::DECIMAL(20, 2) AS discounts,
    sum(net_amount)::DECIMAL(20, 2) AS net_sales,
    sum(profit_amount)::DECIMAL(20, 2) AS profit,
    (round(100 * units_sold / line_count) / 100)::DECIMAL(20, 2) AS units_per_line,
    (round(1000000 * profit / nullif(100 * net_sales, 0)) / 100)::DECIMAL(20, 2) AS profit_margin
FROM sales_rows JOIN stage_products USING (product_id)
GROUP BY category, discount_band
