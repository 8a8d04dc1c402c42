WITH spread AS (
    SELECT *, ingestion_timestamp::DATE - unnest([0, 1, 2, 3, 4, 5, 6]) AS period_start FROM typed_order_items
)
SELECT
    period_start,
    count(*) AS row_count,
    count(*) FILTER ((quantity > 0 AND unit_price >= 0) IS NOT TRUE) AS bad_rows,
    (round(10000 * bad_rows / row_count) / 100)::DECIMAL(5, 2) AS bad_percentage,
    bad_rows >= 5 AND 25 * bad_rows > row_count AS alert
FROM spread
GROUP BY period_start
