WITH reached AS (
    SELECT
        min(date_trunc('second', updated_at)) FILTER (order_status = 'PLACED') AS placed,
        min(date_trunc('second', updated_at)) FILTER (order_status = 'SHIPPED') AS shipped,
        min(date_trunc('second', updated_at)) FILTER (order_status = 'DELIVERED') AS delivered
    FROM typed_orders
    WHERE order_id IS NOT NULL
    GROUP BY order_id
), months AS (
    SELECT
        date_trunc('month', placed)::DATE AS placed_month,
        count(*) AS orders_placed,
        list_sort(list(date_diff('second', placed, shipped)) FILTER (shipped >= placed)) AS to_ship,
        list_sort(list(date_diff('second', placed, delivered)) FILTER (delivered >= placed)) AS to_deliver
    FROM reached
    WHERE placed IS NOT NULL
    GROUP BY placed_month
)
SELECT
    placed_month, orders_placed,
    coalesce(len(to_ship), 0) AS orders_shipped,
    coalesce(len(to_deliver), 0) AS orders_delivered,
    to_ship[ceil(orders_shipped * 50 / 100)::BIGINT] AS median_ship_seconds,
    to_deliver[ceil(orders_delivered * 50 / 100)::BIGINT] AS median_delivery_seconds,
    to_deliver[ceil(orders_delivered * 95 / 100)::BIGINT] AS p95_delivery_seconds
FROM months
