-- Per month of the first order and whether some of it came back: customers,
-- and those with another order within 180 days.
SELECT strftime(date_trunc('month', timezone('UTC', first_date)), '%Y-%m-%d') AS month,
       first_returned,
       CAST(count(*) AS BIGINT) AS customers,
       CAST(count(*) FILTER (again) AS BIGINT) AS repeat_customers,
       ((20000 * count(*) FILTER (again) + count(*)) // (2 * count(*))) / 100.0::DOUBLE AS repeat_rate_pct
FROM (
    SELECT user_id, first_date,
           bool_or(is_returned AND order_date = first_date) AS first_returned,
           bool_or(order_date > first_date AND order_date <= first_date + INTERVAL 4320 HOUR) AS again
    FROM (
        SELECT user_id, order_date, is_returned,
               min(order_date) OVER (PARTITION BY user_id) AS first_date,
               max(order_date) OVER () AS latest
        FROM fact
        WHERE user_id IS NOT NULL AND order_date IS NOT NULL
    ) d
    WHERE first_date <= latest - INTERVAL 4320 HOUR
    GROUP BY user_id, first_date
) c
GROUP BY 1, 2
ORDER BY 1, 2
