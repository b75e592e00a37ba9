-- Each order with its customer's items and returns known just before it.
SELECT o.user_id, o.order_id, o.order_date, CAST(count(f.user_id) AS BIGINT) AS earlier_items,
       CAST(count(*) FILTER (f.is_returned AND f.item_returned_at < o.order_date) AS BIGINT) AS earlier_returns,
       CASE WHEN count(f.user_id) > 0 THEN
           ((20000 * count(*) FILTER (f.is_returned AND f.item_returned_at < o.order_date) + count(f.user_id)) // (2 * count(f.user_id))) / 100.0::DOUBLE
       END AS earlier_rate_pct
FROM (SELECT DISTINCT user_id, order_id, order_date FROM fact WHERE user_id IS NOT NULL AND order_date IS NOT NULL) o
LEFT JOIN fact f ON f.user_id = o.user_id AND f.order_date < o.order_date
GROUP BY o.user_id, o.order_id, o.order_date
