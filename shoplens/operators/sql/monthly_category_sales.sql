-- Monthly trend split by product category, with the category's share of the month.
WITH cat AS (
    SELECT CAST(year(f.order_date) AS INTEGER) AS order_year,
           CAST(month(f.order_date) AS INTEGER) AS order_month, p.category,
           sum(f.sales_amount) AS total_sales,
           count(DISTINCT f.customer_key) AS total_customers,
           sum(f.quantity) AS total_quantity
    FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
    WHERE f.order_date IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT order_year, order_month, category, CAST(total_sales AS BIGINT) AS total_sales,
       total_customers, CAST(total_quantity AS BIGINT) AS total_quantity,
       CASE WHEN sum(total_sales) OVER m <> 0
            THEN CAST(total_sales AS DOUBLE) / CAST(sum(total_sales) OVER m AS DOUBLE)
       END AS share_of_month
FROM cat
WINDOW m AS (PARTITION BY order_year, order_month)
