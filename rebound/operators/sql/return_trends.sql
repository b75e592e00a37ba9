-- Items, returned items and return percentage per order month.
SELECT month,
       CAST(count(*) AS BIGINT) AS total_items,
       CAST(count(*) FILTER (is_returned) AS BIGINT) AS returned_items,
       ((20000 * count(*) FILTER (is_returned) + count(*)) // (2 * count(*))) / 100.0::DOUBLE AS return_percentage
FROM fact
GROUP BY month
ORDER BY month ASC NULLS FIRST
