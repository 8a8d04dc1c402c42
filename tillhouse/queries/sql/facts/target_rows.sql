SELECT DISTINCT ON (store_id, month_date_key)
    store_id, year * 10000 + month * 100 + 1 AS month_date_key, sales_target, profit_target, batch_id
FROM typed_sales_targets SEMI JOIN store_rows USING (store_id)
WHERE month_date_key IS NOT NULL
ORDER BY ingestion_timestamp DESC, sales_target DESC NULLS LAST, profit_target DESC NULLS LAST, batch_id DESC
