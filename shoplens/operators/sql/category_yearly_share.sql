-- Category share of each order year's sales, as text.
WITH cat AS (
    SELECT CAST(year(f.order_date) AS INTEGER) AS order_year, p.category,
           sum(f.sales_amount) AS total_sales
    FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
    WHERE f.order_date IS NOT NULL
    GROUP BY 1, 2
), shares AS (
    SELECT *, sum(total_sales) OVER (PARTITION BY order_year) AS year_sales FROM cat
), hundredths AS (
    SELECT *,
           CASE WHEN year_sales <> 0 THEN
               sign(total_sales) * sign(year_sales)
               * ((abs(total_sales) * 20000 + abs(year_sales)) // (abs(year_sales) * 2))
           END AS h
    FROM shares
)
SELECT order_year, category, CAST(total_sales AS BIGINT) AS total_sales,
       CAST(year_sales AS BIGINT) AS year_sales,
       coalesce(regexp_replace(
           CASE WHEN h < 0 THEN '-' ELSE '' END || CAST(abs(h) // 100 AS VARCHAR) || '.'
           || lpad(CAST(abs(h) % 100 AS VARCHAR), 2, '0'), '\.?0+$', ''), '') || '%'
           AS percentage_of_total
FROM hundredths
