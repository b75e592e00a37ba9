-- Month-over-month change of the return rate, in percentage points.
SELECT month, total_items, returned_items, return_percentage,
       lag(month) OVER (ORDER BY month) AS prev_month,
       CAST(CAST(return_percentage AS DECIMAL(12, 2))
            - CAST(lag(return_percentage) OVER (ORDER BY month) AS DECIMAL(12, 2)) AS DOUBLE) AS change_pp
FROM (
    SELECT month,
           CAST(count(*) AS BIGINT) AS total_items,
           CAST(count(*) FILTER (is_returned) AS BIGINT) AS returned_items,
           ((20000 * count(*) FILTER (is_returned) + count(*)) // (2 * count(*))) / 100.0::DOUBLE AS return_percentage
    FROM fact
    WHERE month IS NOT NULL
    GROUP BY month
) t
ORDER BY month
