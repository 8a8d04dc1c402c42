SELECT
    table_name AS step_name,
    if(table_name = 'fact_sales', 2, 1) AS attempt,
    'SUCCESS' AS status,
    row_count AS rows_processed,
    reject_count AS rows_rejected
FROM built_tables
UNION ALL
SELECT 'fact_sales', 1, 'FAILED', NULL, NULL
