-- One regular or irregular label per gap between consecutive transactions.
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
), lowest AS (
    SELECT customer_id, amount, transaction_date, min(transaction_id) AS lid
    FROM imputed
    WHERE customer_id IS NOT NULL AND amount IS NOT NULL AND transaction_date IS NOT NULL
    GROUP BY 1, 2, 3
), clean_transactions AS (
    SELECT i.transaction_id, i.customer_id, i.amount, i.complete_status,
           CASE WHEN regexp_full_match(d, '\d{2}-\d{2}-\d{4}')
                    THEN (CASE WHEN year(try_strptime(d, '%m-%d-%Y')) >= 1 THEN CAST(try_strptime(d, '%m-%d-%Y') AS DATE) END)
                WHEN strpos(d, '-') > 0 THEN
                    CASE WHEN regexp_full_match(d, '\d{4}-\d{1,2}-\d{1,2}')
                         THEN (CASE WHEN year(try_strptime(d, '%Y-%m-%d')) >= 1 THEN CAST(try_strptime(d, '%Y-%m-%d') AS DATE) END) END
                WHEN strpos(d, '/') > 0 THEN
                    CASE WHEN regexp_full_match(d, '\d{4}/\d{1,2}/\d{1,2}')
                         THEN (CASE WHEN year(try_strptime(d, '%Y/%m/%d')) >= 1 THEN CAST(try_strptime(d, '%Y/%m/%d') AS DATE) END) END
           END AS transaction_date
    FROM (SELECT i.*, trim(i.transaction_date, ' ') AS d FROM imputed i) i
    LEFT JOIN lowest l
        ON i.customer_id = l.customer_id AND i.amount = l.amount
       AND i.transaction_date = l.transaction_date
    WHERE i.transaction_id IS NULL OR l.lid IS NULL OR i.transaction_id <= l.lid
), numbered AS (
    SELECT customer_id, transaction_date AS current_txn,
           lead(transaction_date) OVER w AS next_txn, lead(1) OVER w AS has_next
    FROM clean_transactions
    WHERE customer_id IS NOT NULL
    WINDOW w AS (PARTITION BY customer_id
                 ORDER BY transaction_date NULLS FIRST, transaction_id NULLS FIRST,
                 amount NULLS FIRST, complete_status NULLS FIRST)
), transaction_gaps AS (
    SELECT customer_id, current_txn, next_txn,
           CAST(date_diff('day', current_txn, next_txn) AS INTEGER) AS days_between
    FROM numbered
    WHERE has_next IS NOT NULL
)
SELECT customer_id,
       CASE WHEN days_between > 30 THEN 'IRREGULAR' ELSE 'REGULAR' END AS churn_status
FROM transaction_gaps
