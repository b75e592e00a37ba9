-- Return rate and revenue lost per customer with at least one return.
SELECT user_id, first_name, last_name, gender,
       CAST(count(*) AS BIGINT) AS total_orders,
       CAST(count(*) FILTER (is_returned) AS BIGINT) AS total_returns,
       ((20000 * count(*) FILTER (is_returned) + count(*)) // (2 * count(*))) / 100.0::DOUBLE AS return_rate_pct,
       CAST(sum(CASE WHEN is_returned THEN cents ELSE 0 END) AS BIGINT) / 100.0::DOUBLE AS revenue_lost
FROM fact
GROUP BY user_id, first_name, last_name, gender
HAVING count(*) FILTER (is_returned) > 0
ORDER BY return_rate_pct DESC, revenue_lost DESC NULLS LAST,
         user_id ASC NULLS FIRST, first_name ASC NULLS FIRST, last_name ASC NULLS FIRST, gender ASC NULLS FIRST
