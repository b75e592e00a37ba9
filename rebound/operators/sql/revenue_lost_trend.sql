-- Revenue lost to returns per order month, with the month's counts.
SELECT month,
       CAST(count(*) AS BIGINT) AS total_items,
       CAST(count(*) FILTER (is_returned) AS BIGINT) AS returned_items,
       CAST(sum(CASE WHEN is_returned THEN cents ELSE 0 END) AS BIGINT) / 100.0::DOUBLE AS revenue_lost
FROM fact
GROUP BY month
ORDER BY month ASC NULLS FIRST
