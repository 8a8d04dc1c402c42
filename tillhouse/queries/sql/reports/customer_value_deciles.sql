SELECT
    customer_id, lifetime_value,
    row_number() OVER by_value AS position,
    (1 + 10 * (row_number() OVER by_value - 1) // count(*) OVER ())::INTEGER AS decile,
    (sum(lifetime_value) OVER by_value)::DECIMAL(20, 2) AS cumulative_value,
    (round(1000000 * cumulative_value / nullif(100 * sum(lifetime_value) OVER (), 0)) / 100)::DECIMAL(20, 2)
        AS cumulative_share
FROM mart_customer_360
WHERE lifetime_value IS NOT NULL
WINDOW by_value AS (ORDER BY lifetime_value DESC, customer_id)
