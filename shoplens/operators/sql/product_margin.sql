-- Sales, cost at the time of sale and margin per product and order year.
WITH lines AS (
    SELECT row_number() OVER () AS line, * FROM fact_sales WHERE order_date IS NOT NULL
), costed AS (
    SELECT l.line, p.cost
    FROM lines l JOIN dim_products p ON l.product_key = p.product_key AND p.cost IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY l.line
        ORDER BY coalesce(p.start_date, DATE '0001-01-01') > l.order_date,
                 CASE WHEN coalesce(p.start_date, DATE '0001-01-01') <= l.order_date
                      THEN -datediff('day', DATE '0001-01-01', coalesce(p.start_date, DATE '0001-01-01'))
                      ELSE datediff('day', DATE '0001-01-01', p.start_date) END,
                 p.cost DESC) = 1
), known AS (
    SELECT l.*, CASE WHEN sales_amount IS NOT NULL AND quantity IS NOT NULL THEN c.cost END AS unit_cost
    FROM lines l LEFT JOIN costed c USING (line)
)
SELECT product_key, year(order_date) AS order_year,
       sum(sales_amount) FILTER (unit_cost IS NOT NULL) AS sales,
       sum(CAST(quantity AS BIGINT) * unit_cost) AS cost,
       sum(sales_amount - CAST(quantity AS BIGINT) * unit_cost) AS margin,
       count(*) FILTER (unit_cost IS NULL) AS uncosted_lines
FROM known GROUP BY ALL
