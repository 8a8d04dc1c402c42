-- Every raw store row: its typed values, its text as written, and that text as a list that settles ties.
SELECT
    nullif(COLUMNS(['store_id', 'store_name', 'store_type', 'city', 'country', 'region']), ''),
    if(regexp_full_match(opening_date, '(19|[2-9]\d)\d\d-\d\d-\d\d'), try_cast(opening_date AS DATE), NULL)
        AS opening_date,
    batch_id,
    ingestion_timestamp,
    r AS written,
    [coalesce(text, '') FOR text IN [*COLUMNS(* EXCLUDE ingestion_timestamp)]] AS texts
FROM raw_stores r
