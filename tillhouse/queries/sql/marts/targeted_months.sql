-- Every target of a real month of the calendar, with the store's trade in that month.
WITH planned AS (
    SELECT *, month_date_key // 10000 AS year_number, month_date_key // 100 % 100 AS month_number FROM target_rows
)
SELECT
    store_id, year_number AS year, month_number AS month,
    coalesce(revenue, 0) AS actual_sales, sales_target,
    coalesce(profit, 0) AS actual_profit, profit_target
FROM planned LEFT JOIN monthly_store_summary USING (store_id, year_number, month_number)
WHERE year_number BETWEEN 2018 AND 2027 AND month_number BETWEEN 1 AND 12
