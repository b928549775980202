-- Per order month: shipping lead times and late, missing or suspect shipments.
SELECT CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(month(order_date) AS INTEGER) AS order_month,
       count(*) AS lines,
       count(*) FILTER (WHERE shipping_date >= order_date) AS shipped_lines,
       CAST(sum(date_diff('day', order_date, shipping_date))
                FILTER (WHERE shipping_date >= order_date) AS DOUBLE)
           / nullif(count(*) FILTER (WHERE shipping_date >= order_date), 0)
           AS mean_days_to_ship,
       CAST(max(date_diff('day', order_date, shipping_date))
                FILTER (WHERE shipping_date >= order_date) AS INTEGER) AS max_days_to_ship,
       count(*) FILTER (WHERE shipping_date > due_date) AS late_lines,
       count(*) FILTER (WHERE shipping_date IS NULL) AS missing_shipping,
       count(*) FILTER (WHERE shipping_date < order_date) AS shipped_before_order
FROM fact_sales
WHERE order_date IS NOT NULL
GROUP BY 1, 2
ORDER BY 1, 2
