-- Yearly sales per product name against the name's mean year and its previous year.
WITH yearly AS (
    SELECT CAST(year(f.order_date) AS INTEGER) AS order_year, p.product_name,
           sum(f.sales_amount) AS cs
    FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
    WHERE f.order_date IS NOT NULL
    GROUP BY 1, 2
), cmp AS (
    SELECT *,
           sum(cs) OVER (PARTITION BY product_name)
               // count(cs) OVER (PARTITION BY product_name) AS avg_sales,
           lag(cs) OVER (PARTITION BY product_name ORDER BY order_year) AS py
    FROM yearly
)
SELECT order_year, product_name,
       CAST(cs AS BIGINT) AS current_sales,
       CAST(avg_sales AS BIGINT) AS avg_sales,
       CAST(cs - avg_sales AS BIGINT) AS diff_avg,
       CASE WHEN cs - avg_sales > 0 THEN 'Above AVG'
            WHEN cs - avg_sales < 0 THEN 'Below AVG' ELSE 'AVG' END AS avg_change,
       CAST(py AS BIGINT) AS py_sales,
       CAST(cs - py AS BIGINT) AS diff_py,
       CASE WHEN cs - py > 0 THEN 'Increase'
            WHEN cs - py < 0 THEN 'Decrease' ELSE 'No change' END AS py_change
FROM cmp
ORDER BY product_name NULLS FIRST, order_year
