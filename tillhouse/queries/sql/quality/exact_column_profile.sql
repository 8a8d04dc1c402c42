WITH cells AS (
    SELECT 'raw_customers' AS table_name, column_name, text
    FROM raw_customers UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE ingestion_timestamp)))
    UNION ALL SELECT 'raw_products', column_name, text
    FROM raw_products UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE ingestion_timestamp)))
    UNION ALL SELECT 'raw_orders', column_name, text
    FROM raw_orders UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE ingestion_timestamp)))
    UNION ALL SELECT 'raw_order_items', column_name, text
    FROM raw_order_items UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE ingestion_timestamp)))
    UNION ALL SELECT 'raw_returns', column_name, text
    FROM raw_returns UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE ingestion_timestamp)))
    UNION ALL SELECT 'raw_stores', column_name, text
    FROM raw_stores UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE ingestion_timestamp)))
    UNION ALL SELECT 'raw_sales_targets', column_name, text
    FROM raw_sales_targets UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE ingestion_timestamp)))
)
SELECT
    table_name, column_name,
    count(*) AS row_count,
    count(*) - count(nullif(text, '')) AS missing_rows,
    min(length(nullif(text, '')))::INTEGER AS min_length,
    max(length(nullif(text, '')))::INTEGER AS max_length,
    count(DISTINCT nullif(text, '')) AS distinct_values
FROM cells
WHERE column_name NOT IN ('source_file', 'source_system', 'batch_id')
GROUP BY ALL
