SELECT
    store_id,
    created_at::DATE AS order_day,
    count(DISTINCT order_id) FILTER (NOT is_late) AS order_count,
    count(DISTINCT order_id) FILTER (NOT is_late AND order_status = 'CANCELLED') AS cancelled_orders,
    count(*) FILTER (is_late) AS late_rows
FROM (SELECT *, ingestion_timestamp > created_at + INTERVAL 168 HOURS AS is_late FROM typed_orders)
WHERE order_id IS NOT NULL AND store_id IS NOT NULL AND created_at IS NOT NULL
GROUP BY ALL
