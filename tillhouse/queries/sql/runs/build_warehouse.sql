SELECT table_name, row_count, control_total::DECIMAL(20, 2) AS control_total FROM built_tables
UNION ALL
SELECT 'rejected_records', sum(reject_count)::BIGINT, NULL FROM built_tables
