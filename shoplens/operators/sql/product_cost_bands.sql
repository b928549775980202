-- Product rows per cost band; a NULL cost falls into the top band.
SELECT CASE WHEN cost < 100 THEN 'Below 100'
            WHEN cost BETWEEN 100 AND 500 THEN '100-500'
            WHEN cost > 500 AND cost <= 1000 THEN '500-1000'
            ELSE 'Above 1000' END AS cost_range,
       count(product_key) AS total_products
FROM dim_products
GROUP BY 1
ORDER BY 2 DESC
