WITH edits AS (
    SELECT 'customers' AS feed, ingestion_timestamp, date_trunc('second', updated_at) AS edited FROM typed_customers
    UNION ALL SELECT 'products', ingestion_timestamp, date_trunc('second', updated_at) FROM typed_products
    UNION ALL SELECT 'orders', ingestion_timestamp, date_trunc('second', updated_at) FROM typed_orders
), marks AS (
    SELECT
        feed, ingestion_timestamp,
        max(max(edited)) OVER (in_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS threshold,
        max(max(edited)) OVER in_order AS watermark
    FROM edits
    GROUP BY feed, ingestion_timestamp
    WINDOW in_order AS (PARTITION BY feed ORDER BY ingestion_timestamp)
)
SELECT
    feed, ingestion_timestamp,
    count(edited) FILTER (threshold IS NULL OR edited > threshold) AS rows_kept,
    count(edited) FILTER (edited <= threshold) AS rows_skipped,
    count(*) - count(edited) AS rows_unreadable,
    watermark,
    coalesce(watermark > ingestion_timestamp, false) AS runs_ahead
FROM edits JOIN marks USING (feed, ingestion_timestamp)
GROUP BY ALL
