SELECT table_name, row_count AS clean_rows, reject_count AS reject_rows FROM built_tables WHERE table_name LIKE '%clean'
