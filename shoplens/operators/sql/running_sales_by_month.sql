-- Monthly sales, running total and cumulative truncated mean of monthly mean prices.
WITH per AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_date,
           sum(sales_amount) AS total_sales,
           sum(price) // count(price) AS mean_price
    FROM fact_sales
    WHERE order_date IS NOT NULL
    GROUP BY 1
)
SELECT order_date,
       CAST(total_sales AS BIGINT) AS total_sales,
       CAST(sum(total_sales) OVER w AS BIGINT) AS running_total_sales,
       CAST(sum(mean_price) OVER w // count(mean_price) OVER w AS BIGINT) AS moving_average_price
FROM per
WINDOW w AS (ORDER BY order_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
ORDER BY order_date
