-- The 10 customers with the most returned items.
SELECT user_id, first_name, last_name, gender,
       CAST(count(*) AS BIGINT) AS total_orders,
       CAST(count(*) FILTER (is_returned) AS BIGINT) AS total_returns,
       ((20000 * count(*) FILTER (is_returned) + count(*)) // (2 * count(*))) / 100.0::DOUBLE AS return_rate_pct,
       CAST(sum(CASE WHEN is_returned THEN cents ELSE 0 END) AS BIGINT) / 100.0::DOUBLE AS revenue_lost
FROM fact
GROUP BY user_id, first_name, last_name, gender
HAVING count(*) FILTER (is_returned) > 0
ORDER BY total_returns DESC, user_id ASC NULLS LAST, first_name ASC NULLS LAST,
         last_name ASC NULLS LAST, gender ASC NULLS LAST
LIMIT 10
