-- Monthly return rate for each customer country.
SELECT month, customer_country,
       CAST(count(*) AS BIGINT) AS total_items,
       CAST(count(*) FILTER (is_returned) AS BIGINT) AS returned_items,
       ((20000 * count(*) FILTER (is_returned) + count(*)) // (2 * count(*))) / 100.0::DOUBLE AS return_percentage
FROM fact
GROUP BY month, customer_country
ORDER BY month ASC NULLS FIRST, customer_country ASC NULLS FIRST
