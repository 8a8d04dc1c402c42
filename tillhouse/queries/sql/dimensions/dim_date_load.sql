WITH days AS (SELECT DATE '2018-01-01' + range::INTEGER AS full_date FROM range(3652))
SELECT
    strftime(full_date, '%Y%m%d')::INTEGER AS date_key,
    full_date,
    day(full_date)::INTEGER AS day_number,
    upper(dayname(full_date)) AS day_name,
    week(full_date)::INTEGER AS week_number,
    month(full_date)::INTEGER AS month_number,
    upper(monthname(full_date)) AS month_name,
    quarter(full_date)::INTEGER AS quarter_number,
    year(full_date)::INTEGER AS year_number,
    if(isodow(full_date) >= 6, 'Y', 'N') AS is_weekend,
    'N' AS is_holiday,
    (SELECT count(*) FROM raw_orders WHERE order_date = full_date::VARCHAR) AS order_rows
FROM days
