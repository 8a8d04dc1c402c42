-- Every raw order line: its typed values, its text as written, and that text as a list that settles ties.
SELECT
    nullif(COLUMNS(['order_item_id', 'order_id', 'product_id']), ''),
    if(regexp_full_match(quantity, '-?\d{1,9}'), try_cast(quantity AS INTEGER), NULL) AS quantity,
    if(regexp_full_match(unit_price, '-?\d{1,10}(\.\d\d?)?'), try_cast(unit_price AS DECIMAL(12, 2)), NULL)
        AS unit_price,
    if(regexp_full_match(discount_amount, '-?\d{1,10}(\.\d\d?)?'), try_cast(discount_amount AS DECIMAL(12, 2)), NULL)
        AS discount_amount,
    if(regexp_full_match(tax_amount, '-?\d{1,10}(\.\d\d?)?'), try_cast(tax_amount AS DECIMAL(12, 2)), NULL)
        AS tax_amount,
    batch_id,
    ingestion_timestamp,
    r AS written,
    [coalesce(text, '') FOR text IN [*COLUMNS(* EXCLUDE ingestion_timestamp)]] AS texts
FROM raw_order_items r
