-- Every raw order row: its typed values, its text as written, and that text as a list that settles ties.
SELECT
    nullif(COLUMNS(['order_id', 'customer_id', 'store_id']), ''),
    if(regexp_full_match(order_date, '(19|[2-9]\d)\d\d-\d\d-\d\d'), try_cast(order_date AS DATE), NULL) AS order_date,
    nullif(COLUMNS(['order_status', 'currency']), ''),
    if(regexp_full_match(total_amount, '-?\d{1,12}(\.\d\d?)?'), try_cast(total_amount AS DECIMAL(14, 2)), NULL)
        AS total_amount,
    if(
        regexp_full_match(created_at, '(19|[2-9]\d)\d\d-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'),
        try_cast(created_at AS TIMESTAMP),
        NULL
    ) AS created_at,
    if(
        regexp_full_match(updated_at, '(19|[2-9]\d)\d\d-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'),
        try_cast(updated_at AS TIMESTAMP),
        NULL
    ) AS updated_at,
    batch_id,
    ingestion_timestamp,
    r AS written,
    [coalesce(text, '') FOR text IN [*COLUMNS(* EXCLUDE ingestion_timestamp)]] AS texts
FROM raw_orders r
