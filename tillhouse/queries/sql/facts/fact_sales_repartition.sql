WITH ranges (partition_name, first_year, last_year) AS (
    VALUES
        ('p_2023', 0, 2023), ('p_2024', 2024, 2024), ('p_2025', 2025, 2025), ('p_2026', 2026, 2026),
        ('p_2027', 2027, 2027), ('p_future', 2028, 9999)
)
SELECT
    partition_name,
    count(date_key) AS row_count,
    min(date_key) AS first_date_key,
    max(date_key) AS last_date_key,
    sum(net_amount)::DECIMAL(20, 2) AS net_amount
FROM ranges LEFT JOIN sales_rows ON date_key // 10000 BETWEEN first_year AND last_year
GROUP BY partition_name
