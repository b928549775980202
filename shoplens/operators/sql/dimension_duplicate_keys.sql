-- Dimension keys held by more than one row (NULL counts as one value).
SELECT 'dim_customers' AS table_name, CAST(customer_key AS BIGINT) AS key_value,
       count(*) AS row_count
FROM dim_customers GROUP BY customer_key HAVING count(*) > 1
UNION ALL
SELECT 'dim_products', CAST(product_key AS BIGINT), count(*)
FROM dim_products GROUP BY product_key HAVING count(*) > 1
