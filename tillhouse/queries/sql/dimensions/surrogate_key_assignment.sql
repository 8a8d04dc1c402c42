WITH ids AS (
    SELECT order_item_id, if(min(ingestion_timestamp) < '2026-01-01', 1, 2) AS load_number
    FROM raw_order_items WHERE order_item_id <> '' GROUP BY order_item_id
)
SELECT order_item_id, row_number() OVER (ORDER BY load_number, order_item_id) AS surrogate_key, load_number FROM ids
