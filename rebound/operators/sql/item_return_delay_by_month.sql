-- Days from order to return per order month, by the item's own return time.
SELECT month,
       CAST(count(*) FILTER (is_returned) AS BIGINT) AS returned_items,
       CAST(count(days) AS BIGINT) AS dated_returns,
       avg(days) AS mean_delay_days,
       max(days) AS max_delay_days,
       CAST(count(*) FILTER (days > 30) AS BIGINT) AS returns_after_30_days
FROM (
    SELECT month, is_returned,
           CASE WHEN is_returned THEN (epoch_us(item_returned_at) - epoch_us(order_date)) / 86400000000.0::DOUBLE END AS days
    FROM fact
) d
GROUP BY month
