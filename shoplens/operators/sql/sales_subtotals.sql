-- Sales by every subset of category, country and order year.
WITH star AS (
    SELECT f.*, p.category, c.country, year(f.order_date) AS order_year
    FROM fact_sales f
    LEFT JOIN dim_products p ON f.product_key = p.product_key
    LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
)
SELECT coalesce(nullif(concat_ws(',', CASE WHEN grouping(category) = 0 THEN 'category' END,
                                 CASE WHEN grouping(country) = 0 THEN 'country' END,
                                 CASE WHEN grouping(order_year) = 0 THEN 'order_year' END), ''), 'all') AS level,
       category, country, order_year, sum(sales_amount) AS total_sales,
       count(DISTINCT customer_key) AS total_customers, sum(quantity) AS total_quantity
FROM star GROUP BY CUBE (category, country, order_year)
