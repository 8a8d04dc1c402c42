SELECT
    category,
    count(DISTINCT product_id) AS product_count,
    sum(revenue)::DECIMAL(20, 2) AS revenue,
    sum(profit)::DECIMAL(20, 2) AS profit,
    sum(units_sold)::BIGINT AS units_sold,
    sum(units_returned)::BIGINT AS units_returned,
    (round(100 * sum(return_rate) / count(return_rate)) / 100)::DECIMAL(20, 2) AS average_return_rate,
    (round(10000 * sum(units_returned) / sum(units_sold)) / 100)::DECIMAL(20, 2) AS overall_return_rate
FROM mart_monthly_product
GROUP BY category
