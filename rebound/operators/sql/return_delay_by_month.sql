-- Per order month: returned items, returns whose order has both times, the
-- mean and largest gap from order to return in days, and gaps over 30 days.
SELECT month,
       CAST(count(*) FILTER (is_returned) AS BIGINT) AS returned_items,
       CAST(count(gap) AS BIGINT) AS dated_returns,
       CASE WHEN count(gap) > 0 THEN
           sign(sum(gap)) * ((2 * abs(sum(gap)) + count(gap) * 864000000)
                             // (2 * count(gap) * 864000000)) / 100.0::DOUBLE END AS avg_days_to_return,
       CASE WHEN count(gap) > 0 THEN
           sign(max(gap)) * ((2 * abs(max(gap)) + 864000000) // (2 * 864000000)) / 100.0::DOUBLE END AS max_days_to_return,
       CAST(count(*) FILTER (gap > 30 * 86400000000) AS BIGINT) AS returned_after_late_days
FROM (
    SELECT month, is_returned,
           CASE WHEN is_returned AND returned_date IS NOT NULL AND order_date IS NOT NULL
                THEN CAST(epoch_us(returned_date) - epoch_us(order_date) AS HUGEINT) END AS gap
    FROM fact
) t
GROUP BY month
ORDER BY month ASC NULLS FIRST
