-- Each category's sales and its share of all sales as text, e.g. 79.21%.
WITH cat AS (
    SELECT p.category, sum(f.sales_amount) AS total_sales
    FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
    GROUP BY 1
), shares AS (
    SELECT *, sum(total_sales) OVER () AS overall_sales FROM cat
), hundredths AS (
    SELECT *,
           CASE WHEN overall_sales <> 0 THEN
               sign(total_sales) * sign(overall_sales)
               * ((abs(total_sales) * 20000 + abs(overall_sales)) // (abs(overall_sales) * 2))
           END AS h
    FROM shares
)
SELECT category, CAST(total_sales AS BIGINT) AS total_sales,
       CAST(overall_sales AS BIGINT) AS overall_sales,
       coalesce(regexp_replace(
           CASE WHEN h < 0 THEN '-' ELSE '' END || CAST(abs(h) // 100 AS VARCHAR) || '.'
           || lpad(CAST(abs(h) % 100 AS VARCHAR), 2, '0'), '\.?0+$', ''), '') || '%'
           AS percentage_of_total
FROM hundredths
ORDER BY total_sales DESC NULLS LAST
