SELECT
    store_id,
    count(*) AS months,
    count(*) FILTER (m.actual_sales >= m.sales_target) AS months_met,
    sum(m.actual_sales)::DECIMAL(20, 2) AS actual_sales,
    sum(m.sales_target)::DECIMAL(20, 2) AS sales_target,
    (round(1000000 * sum(m.actual_sales) / nullif(100 * sum(m.sales_target), 0)) / 100)::DECIMAL(20, 2)
        AS sales_achievement,
    sum(m.actual_profit)::DECIMAL(20, 2) AS actual_profit,
    sum(m.profit_target)::DECIMAL(20, 2) AS profit_target,
    (round(1000000 * sum(m.actual_profit) / nullif(100 * sum(m.profit_target), 0)) / 100)::DECIMAL(20, 2)
        AS profit_achievement
FROM targeted_months m
WHERE year * 100 + month <= 202606
GROUP BY store_id
