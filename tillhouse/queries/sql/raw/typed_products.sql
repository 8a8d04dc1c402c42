-- Every raw product row: its typed values, its text as written, and that text as a list that settles ties.
SELECT
    nullif(COLUMNS(['product_id', 'product_name', 'category', 'subcategory', 'brand', 'supplier_id']), ''),
    if(regexp_full_match(unit_cost, '-?\d{1,10}(\.\d\d?)?'), try_cast(unit_cost AS DECIMAL(12, 2)), NULL) AS unit_cost,
    if(regexp_full_match(list_price, '-?\d{1,10}(\.\d\d?)?'), try_cast(list_price AS DECIMAL(12, 2)), NULL)
        AS list_price,
    nullif(active_flag, '') AS active_flag,
    if(
        regexp_full_match(updated_at, '(19|[2-9]\d)\d\d-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'),
        try_cast(updated_at AS TIMESTAMP),
        NULL
    ) AS updated_at,
    batch_id,
    ingestion_timestamp,
    r AS written,
    [coalesce(text, '') FOR text IN [*COLUMNS(* EXCLUDE ingestion_timestamp)]] AS texts
FROM raw_products r
