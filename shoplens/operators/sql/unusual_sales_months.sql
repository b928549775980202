-- Months in which a product's sales leave its own trend and season.
WITH known AS (
    SELECT product_key, date_trunc('month', order_date) AS month, sales_amount
    FROM fact_sales WHERE product_key IS NOT NULL AND order_date IS NOT NULL
), months AS (
    SELECT product_key, unnest(generate_series(min(month), (SELECT max(month) FROM known), INTERVAL 1 MONTH)) AS month
    FROM known GROUP BY product_key
), series AS (
    SELECT m.product_key, m.month, coalesce(sum(k.sales_amount), 0) AS total
    FROM months m LEFT JOIN known k ON m.product_key = k.product_key AND m.month = k.month
    GROUP BY ALL
), trended AS (
    SELECT *, median(total) OVER (PARTITION BY product_key ORDER BY month
                                  RANGE BETWEEN INTERVAL 6 MONTH PRECEDING AND INTERVAL 6 MONTH FOLLOWING) AS trend,
           count(*) OVER (PARTITION BY product_key) AS n
    FROM series
), seasonal AS (
    SELECT *, trend + CASE WHEN n < 36 THEN 0
                      ELSE median(total - trend) OVER (PARTITION BY product_key, month(month)) END AS expected
    FROM trended
), judged AS (
    SELECT *, median(abs(total - expected)) OVER (PARTITION BY product_key) AS usual FROM seasonal
)
SELECT product_key, CAST(month AS DATE) AS sales_month, total AS total_sales, expected AS expected_sales
FROM judged WHERE usual > 0 AND abs(total - expected) > 5 * usual
