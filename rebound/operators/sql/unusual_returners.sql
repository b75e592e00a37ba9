-- Customers with at least 5 items whose returns lie 2 or more standard
-- deviations above what the overall return rate predicts.
SELECT c.*,
       (c.total_returns - c.total_orders * p.p) / sqrt(c.total_orders * p.p * (1 - p.p)) AS z_score
FROM (
    SELECT user_id, first_name, last_name, gender,
           CAST(count(*) AS BIGINT) AS total_orders,
           CAST(count(*) FILTER (is_returned) AS BIGINT) AS total_returns,
           ((20000 * count(*) FILTER (is_returned) + count(*)) // (2 * count(*))) / 100.0::DOUBLE AS return_rate_pct,
           CAST(sum(CASE WHEN is_returned THEN cents ELSE 0 END) AS BIGINT) / 100.0::DOUBLE AS revenue_lost
    FROM fact
    GROUP BY user_id, first_name, last_name, gender
    HAVING count(*) FILTER (is_returned) > 0
) c, (
    SELECT CAST(count(*) FILTER (is_returned) AS DOUBLE) / count(*) AS p FROM fact
) p
WHERE p.p > 0 AND p.p < 1 AND c.total_orders >= 5
  AND (c.total_returns - c.total_orders * p.p) / sqrt(c.total_orders * p.p * (1 - p.p)) >= 2.0
ORDER BY z_score DESC, user_id ASC NULLS FIRST, first_name ASC NULLS FIRST,
         last_name ASC NULLS FIRST, gender ASC NULLS FIRST
