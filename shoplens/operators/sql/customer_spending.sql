-- Lifetime spend, first and last order and month span per customer of the dimension.
SELECT c.customer_key,
       CAST(sum(f.sales_amount) AS BIGINT) AS total_spend,
       min(f.order_date) AS first_order,
       max(f.order_date) AS last_order,
       CAST(date_diff('month', min(f.order_date), max(f.order_date)) AS INTEGER)
           AS life_span_month
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY c.customer_key
