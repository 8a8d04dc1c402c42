SELECT
    order_item_id,
    CASE WHEN run = 1 THEN 'kept' WHEN count(*) OVER line = 1 THEN 'inserted' ELSE 'updated' END AS action,
    * EXCLUDE (run, order_item_id, gross_amount)
FROM sales_of_two_runs
WINDOW line AS (PARTITION BY order_item_id)
QUALIFY run = max(run) OVER line
