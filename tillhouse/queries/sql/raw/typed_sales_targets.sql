-- Every raw target row: its typed values and its text as written.
SELECT
    nullif(store_id, '') AS store_id,
    if(regexp_full_match(year, '\d{4}'), try_cast(year AS INTEGER), NULL) AS year,
    if(regexp_full_match(month, '\d\d?'), try_cast(month AS INTEGER), NULL) AS month,
    if(regexp_full_match(sales_target, '-?\d{1,12}(\.\d\d?)?'), try_cast(sales_target AS DECIMAL(14, 2)), NULL)
        AS sales_target,
    if(regexp_full_match(profit_target, '-?\d{1,12}(\.\d\d?)?'), try_cast(profit_target AS DECIMAL(14, 2)), NULL)
        AS profit_target,
    batch_id,
    ingestion_timestamp,
    r AS written
FROM raw_sales_targets r
