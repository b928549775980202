-- Repeat groups of customer, amount and raw date text after imputation.
WITH fixed AS (
    SELECT transaction_id, customer_id, transaction_date, amount,
           upper(left(complete_status, 1)) || lower(substr(complete_status, 2))
               AS complete_status
    FROM transactions_raw
), mean AS (
    SELECT CASE WHEN count(amount) > 0 THEN
               CAST(sign(sum(amount)) * ((abs(CAST(sum(amount) * 100 AS HUGEINT)) * 2
                    + count(amount)) // (2 * count(amount))) AS DECIMAL(18, 0)) * 0.01
           END AS m
    FROM transactions_raw
), imputed AS (
    SELECT transaction_id, customer_id, transaction_date,
           CAST(coalesce(amount, (SELECT m FROM mean)) AS DECIMAL(12, 2)) AS amount,
           complete_status
    FROM fixed
)
SELECT customer_id, amount, transaction_date, count(*) AS cnt
FROM imputed
GROUP BY 1, 2, 3
HAVING count(*) > 1
