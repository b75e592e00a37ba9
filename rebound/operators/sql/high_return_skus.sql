-- Return rate and revenue lost per product with at least 10 items.
SELECT product_id, product_name,
       CAST(count(*) AS BIGINT) AS total_orders,
       CAST(count(*) FILTER (is_returned) AS BIGINT) AS total_returns,
       ((20000 * count(*) FILTER (is_returned) + count(*)) // (2 * count(*))) / 100.0::DOUBLE AS return_rate_pct,
       CAST(sum(CASE WHEN is_returned THEN cents ELSE 0 END) AS BIGINT) / 100.0::DOUBLE AS revenue_lost
FROM fact
GROUP BY product_id, product_name
HAVING count(*) >= 10
ORDER BY return_rate_pct DESC, product_id ASC NULLS FIRST, product_name ASC NULLS FIRST
