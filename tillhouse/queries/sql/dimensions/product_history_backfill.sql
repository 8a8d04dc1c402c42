WITH runs AS (
    SELECT DISTINCT product_id, ingestion_timestamp::DATE AS run_date FROM valid_products
), states AS (
    SELECT DISTINCT ON (run_date, product_id)
        *, struct_pack(product_name, category, subcategory, brand, unit_cost, list_price) AS tracked
    FROM valid_products JOIN runs USING (product_id)
    WHERE ingestion_timestamp::DATE <= run_date
    ORDER BY updated_at DESC NULLS FIRST, ingestion_timestamp DESC, texts DESC
), changes AS (
    FROM states QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY product_id ORDER BY run_date)
)
SELECT
    product_id,
    (row_number() OVER by_run)::INTEGER AS version,
    product_name, category, subcategory, brand, supplier_id, unit_cost, list_price,
    run_date AS effective_from,
    lead(run_date) OVER by_run - 1 AS effective_to,
    (lead(run_date) OVER by_run IS NULL)::INTEGER AS is_current
FROM changes
WINDOW by_run AS (PARTITION BY product_id ORDER BY run_date)
