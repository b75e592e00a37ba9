-- Days from order to return per product category, by the item's own return time.
SELECT product_category,
       CAST(count(*) FILTER (is_returned) AS BIGINT) AS returned_items,
       CAST(count(days) AS BIGINT) AS dated_returns,
       avg(days) AS mean_delay_days,
       quantile_disc(days, 0.5) AS median_delay_days,
       quantile_disc(days, 0.9) AS p90_delay_days
FROM (
    SELECT product_category, is_returned,
           CASE WHEN is_returned THEN (epoch_us(item_returned_at) - epoch_us(order_date)) / 86400000000.0::DOUBLE END AS days
    FROM fact
) d
GROUP BY product_category
