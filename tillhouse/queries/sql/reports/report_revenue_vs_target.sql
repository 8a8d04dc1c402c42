WITH sold AS (
    SELECT year_number AS year, month_number AS month, sum(revenue) AS sales FROM monthly_store_summary GROUP BY ALL
), planned AS (
    SELECT
        year, month,
        sum(actual_sales)::DECIMAL(20, 2) AS targeted_sales,
        sum(sales_target)::DECIMAL(20, 2) AS sales_target
    FROM mart_store_target
    GROUP BY ALL
), months AS (
    SELECT year, month, coalesce(sales, 0)::DECIMAL(20, 2) AS revenue, targeted_sales, sales_target
    FROM sold FULL JOIN planned USING (year, month)
)
SELECT
    this.*,
    (round(1000000 * this.targeted_sales / nullif(100 * this.sales_target, 0)) / 100)::DECIMAL(20, 2)
        AS achievement_percentage,
    earlier.revenue AS prior_year_revenue,
    (round(1000000 * (this.revenue - earlier.revenue) / nullif(100 * earlier.revenue, 0)) / 100)::DECIMAL(20, 2)
        AS growth_percentage
FROM months this LEFT JOIN months earlier ON earlier.year = this.year - 1 AND earlier.month = this.month
