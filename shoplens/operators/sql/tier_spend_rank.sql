-- Total spend per customer, densely ranked within the tier, lowest first.
WITH clean_customers AS (
    SELECT customer_id,
           upper(left(fn, 1)) || lower(substr(fn, 2)) AS first_name,
           upper(left(ln, 1)) || lower(substr(ln, 2)) AS last_name,
           coalesce(nullif(trim(email, ' '), ''), 'Unknown') AS email,
           trim(phone, ' ') AS phone,
           CASE WHEN strpos(sd, '/') > 0 THEN
                    CASE WHEN regexp_full_match(sd, '\d{4}/\d{1,2}/\d{1,2}')
                         THEN (CASE WHEN year(try_strptime(sd, '%Y/%m/%d')) >= 1 THEN CAST(try_strptime(sd, '%Y/%m/%d') AS DATE) END) END
                WHEN regexp_full_match(sd, '\d{2}-\d{2}-\d{4}')
                    THEN (CASE WHEN year(try_strptime(sd, '%d-%m-%Y')) >= 1 THEN CAST(try_strptime(sd, '%d-%m-%Y') AS DATE) END)
                WHEN regexp_full_match(sd, '\d{4}-\d{1,2}-\d{1,2}')
                    THEN (CASE WHEN year(try_strptime(sd, '%Y-%m-%d')) >= 1 THEN CAST(try_strptime(sd, '%Y-%m-%d') AS DATE) END)
           END AS signup_date,
           tier
    FROM (SELECT *,
                 coalesce(nullif(trim(first_name, ' '), ''), 'Unknown') AS fn,
                 coalesce(nullif(trim(last_name, ' '), ''), 'Unknown') AS ln,
                 trim(signup_date, ' ') AS sd
          FROM customers_raw)
), fixed AS (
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
), per AS (
    SELECT c.customer_id, c.first_name, c.last_name, c.tier, sum(t.amount) AS amount
    FROM clean_customers c JOIN clean_transactions t ON c.customer_id = t.customer_id
    GROUP BY 1, 2, 3, 4
)
SELECT customer_id, first_name, last_name, CAST(amount AS DECIMAL(22, 2)) AS amount, tier,
       CAST(dense_rank() OVER (PARTITION BY tier ORDER BY amount NULLS FIRST) AS INTEGER)
           AS tier_rank
FROM per
