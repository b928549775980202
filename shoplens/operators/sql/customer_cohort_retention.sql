-- Share of each first-order cohort (month of first dated order) ordering N months later.
WITH months AS (
    SELECT DISTINCT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS order_month
    FROM fact_sales
    WHERE order_date IS NOT NULL AND customer_key IS NOT NULL
), first AS (
    SELECT customer_key, min(order_month) AS cohort_month FROM months GROUP BY 1
), active AS (
    SELECT f.cohort_month,
           CAST(date_diff('month', f.cohort_month, m.order_month) AS INTEGER) AS months_since,
           count(*) AS active_customers
    FROM months m JOIN first f ON m.customer_key = f.customer_key
    GROUP BY 1, 2
)
SELECT cohort_month, months_since, active_customers,
       max(CASE WHEN months_since = 0 THEN active_customers END)
           OVER (PARTITION BY cohort_month) AS cohort_size,
       CAST(active_customers AS DOUBLE)
           / max(CASE WHEN months_since = 0 THEN active_customers END)
             OVER (PARTITION BY cohort_month) AS retention
FROM active
ORDER BY cohort_month, months_since
