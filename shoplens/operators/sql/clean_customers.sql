-- Cleaned customer extract: trimmed, placeholders, capitalized names, parsed dates.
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
)
SELECT * FROM clean_customers
