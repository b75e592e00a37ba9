-- Per order month, rows whose return flag and order return time disagree.
SELECT month,
       CAST(count(*) FILTER (is_returned AND returned_date IS NULL) AS BIGINT) AS returned_without_date,
       CAST(count(*) FILTER (NOT is_returned AND returned_date IS NOT NULL) AS BIGINT) AS date_without_return
FROM fact
GROUP BY month
ORDER BY month ASC NULLS FIRST
