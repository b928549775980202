-- Failing fact rows per quality check; all six checks are always listed.
WITH flagged AS (
    SELECT f.*,
           f.order_date IS NULL AS no_order_date,
           p.product_key IS NULL AS orphan_product,
           c.customer_key IS NULL AS orphan_customer,
           coalesce(f.sales_amount <> CAST(f.quantity AS BIGINT) * f.price, false)
               AS amount_mismatch,
           f.sales_amount IS NULL OR f.price IS NULL AS missing_amount
    FROM fact_sales f
    LEFT JOIN (SELECT DISTINCT product_key FROM dim_products) p
        ON f.product_key = p.product_key
    LEFT JOIN (SELECT DISTINCT customer_key FROM dim_customers) c
        ON f.customer_key = c.customer_key
), repeats AS (
    SELECT sum(n - 1) AS extra FROM (
        SELECT count(*) AS n FROM fact_sales
        GROUP BY order_number, product_key, customer_key, order_date, shipping_date,
                 due_date, sales_amount, quantity, price)
)
SELECT * FROM (VALUES
    ('no_order_date', (SELECT count(*) FILTER (WHERE no_order_date) FROM flagged)),
    ('orphan_product', (SELECT count(*) FILTER (WHERE orphan_product) FROM flagged)),
    ('orphan_customer', (SELECT count(*) FILTER (WHERE orphan_customer) FROM flagged)),
    ('amount_mismatch', (SELECT count(*) FILTER (WHERE amount_mismatch) FROM flagged)),
    ('missing_amount', (SELECT count(*) FILTER (WHERE missing_amount) FROM flagged)),
    ('repeated_line', (SELECT CAST(coalesce(extra, 0) AS BIGINT) FROM repeats))
) AS t(check_name, "rows")
