-- Lines ordered but not yet shipped on each day.
WITH days AS (
    SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS day
    FROM fact_sales
), placed AS (
    SELECT order_date, shipping_date, count(*) AS n, sum(coalesce(sales_amount, 0)) AS amount
    FROM fact_sales WHERE order_date IS NOT NULL GROUP BY ALL
)
SELECT day, coalesce(sum(n) FILTER (day < shipping_date), 0) AS open_lines,
       coalesce(sum(amount) FILTER (day < shipping_date), 0) AS open_amount,
       coalesce(sum(n) FILTER (shipping_date IS NULL), 0) AS undated_lines
FROM days LEFT JOIN placed ON order_date <= day
GROUP BY day
