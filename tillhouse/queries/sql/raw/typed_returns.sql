-- Every raw return: its typed values, its text as written, and that text as a list that settles ties.
SELECT
    nullif(COLUMNS(['return_id', 'order_item_id']), ''),
    if(regexp_full_match(return_date, '(19|[2-9]\d)\d\d-\d\d-\d\d'), try_cast(return_date AS DATE), NULL)
        AS return_date,
    nullif(return_reason, '') AS return_reason,
    if(regexp_full_match(return_quantity, '-?\d{1,9}'), try_cast(return_quantity AS INTEGER), NULL) AS return_quantity,
    if(regexp_full_match(refund_amount, '-?\d{1,10}(\.\d\d?)?'), try_cast(refund_amount AS DECIMAL(12, 2)), NULL)
        AS refund_amount,
    batch_id,
    ingestion_timestamp,
    r AS written,
    [coalesce(text, '') FOR text IN [*COLUMNS(* EXCLUDE ingestion_timestamp)]] AS texts
FROM raw_returns r
