-- Order lines with product and customer attributes (left joins, repeats multiply).
SELECT f.order_number, f.product_key, f.customer_key, f.order_date, f.sales_amount,
       f.quantity, f.price, p.product_name, p.category, p.subcategory, p.cost, c.country
FROM fact_sales f
LEFT JOIN dim_products p ON f.product_key = p.product_key
LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
