WITH days AS (
    SELECT store_id, unnest(generate_series(min(sales_date), DATE '2026-06-30', INTERVAL 1 DAY))::DATE AS sales_date
    FROM mart_daily_sales
    GROUP BY store_id
), filled AS (
    SELECT store_id, sales_date, coalesce(net_sales, 0) AS net_sales
    FROM days LEFT JOIN mart_daily_sales USING (store_id, sales_date)
), totals AS (
    SELECT
        *,
        (sum(net_sales) OVER (by_day ROWS 6 PRECEDING))::DECIMAL(20, 2) AS net_7_days,
        (sum(net_sales) OVER (by_day ROWS 27 PRECEDING))::DECIMAL(20, 2) AS net_28_days,
        (sum(net_sales) OVER (PARTITION BY store_id, year(sales_date) ORDER BY sales_date))::DECIMAL(20, 2)
            AS net_year_to_date
    FROM filled
    WINDOW by_day AS (PARTITION BY store_id ORDER BY sales_date)
)
SELECT this.*, earlier.net_28_days AS net_28_days_year_ago
FROM totals this
LEFT JOIN totals earlier ON earlier.store_id = this.store_id AND earlier.sales_date = this.sales_date - 364
