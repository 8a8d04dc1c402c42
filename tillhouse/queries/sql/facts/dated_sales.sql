-- The sales that fall on a day of the calendar.
SELECT
    *,
    date_key // 10000 AS year,
    date_key // 100 % 100 AS month,
    strptime(date_key::VARCHAR, '%Y%m%d')::DATE AS sales_date
FROM sales_rows
WHERE date_key BETWEEN 20180101 AND 20271231
