-- Per product the day that best splits its sales into a lower return rate
-- before and a higher one from that day on.
, sales AS (
    SELECT product_id, CAST(timezone('UTC', order_date) AS DATE) AS day, is_returned::INT AS k FROM fact WHERE product_id IS NOT NULL AND order_date IS NOT NULL
), splits AS (
    SELECT d.product_id, d.day AS break_day, count(*) FILTER (s.day < d.day) AS n1, coalesce(sum(s.k) FILTER (s.day < d.day), 0) AS k1,
           count(*) FILTER (s.day >= d.day) AS n2, sum(s.k) FILTER (s.day >= d.day) AS k2
    FROM (SELECT DISTINCT product_id, day FROM sales) d JOIN sales s ON s.product_id = d.product_id
    GROUP BY d.product_id, d.day
), scored AS (
    SELECT *, 2 * (
        k1 * ln(greatest(k1, 1))
        + (n1 - k1) * ln(greatest((n1 - k1), 1))
        - n1 * ln(greatest(n1, 1))
        + k2 * ln(greatest(k2, 1))
        + (n2 - k2) * ln(greatest((n2 - k2), 1))
        - n2 * ln(greatest(n2, 1))
        - (k1 + k2) * ln(greatest((k1 + k2), 1))
        - (n1 + n2 - k1 - k2) * ln(greatest((n1 + n2 - k1 - k2), 1))
        + (n1 + n2) * ln(greatest((n1 + n2), 1))
    ) AS score
    FROM splits WHERE n1 > 0 AND n1 + n2 >= 10 AND k2 * n1 > k1 * n2
)
SELECT product_id, break_day, CAST(n1 AS BIGINT) AS items_before, CAST(k1 AS BIGINT) AS returns_before,
       CAST(n2 AS BIGINT) AS items_after, CAST(k2 AS BIGINT) AS returns_after, score
FROM scored
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY round(score, 9) DESC, break_day) = 1
