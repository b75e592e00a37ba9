-- Month-over-month change of each category's return rate.
SELECT product_category, month, total_items, returned_items, return_percentage,
       lag(month) OVER w AS prev_month,
       CAST(CAST(return_percentage AS DECIMAL(12, 2))
            - CAST(lag(return_percentage) OVER w AS DECIMAL(12, 2)) AS DOUBLE) AS change_pp
FROM (
    SELECT month, product_category,
           CAST(count(*) AS BIGINT) AS total_items,
           CAST(count(*) FILTER (is_returned) AS BIGINT) AS returned_items,
           ((20000 * count(*) FILTER (is_returned) + count(*)) // (2 * count(*))) / 100.0::DOUBLE AS return_percentage
    FROM fact
    WHERE month IS NOT NULL
    GROUP BY month, product_category
) t
WINDOW w AS (PARTITION BY product_category ORDER BY month)
ORDER BY product_category ASC NULLS FIRST, month
