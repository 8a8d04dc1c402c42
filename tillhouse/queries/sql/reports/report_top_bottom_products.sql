WITH sold AS (
    SELECT
        product_id, product_name, category,
        sum(revenue)::DECIMAL(20, 2) AS revenue,
        sum(units_sold)::BIGINT AS units_sold
    FROM mart_monthly_product
    GROUP BY ALL
), ranked AS (
    SELECT 'top' AS ranking, (row_number() OVER (ORDER BY revenue DESC, product_id))::INTEGER AS position, *
    FROM sold WHERE revenue IS NOT NULL
    UNION ALL
    SELECT 'bottom', (row_number() OVER (ORDER BY revenue, product_id))::INTEGER, * FROM sold WHERE revenue IS NOT NULL
)
SELECT * FROM ranked WHERE position <= 10
