-- Pairs of products of one order that come back together more often than the
-- share p of all pairs of which at least one product came back.
, lines AS (
    SELECT order_id, product_id, bool_or(is_returned) AS back FROM fact WHERE order_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL
), counts AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS either_returned, count(*) FILTER (a.back AND b.back) AS both_returned
    FROM lines a JOIN lines b ON a.order_id = b.order_id AND a.product_id < b.product_id
    WHERE a.back OR b.back
    GROUP BY ALL
), rates AS (
    SELECT *, both_returned / either_returned::DOUBLE AS together_rate, sum(both_returned) OVER () / (sum(either_returned) OVER ())::DOUBLE AS p FROM counts
)
SELECT product_a, product_b, CAST(either_returned AS BIGINT) AS either_returned, CAST(both_returned AS BIGINT) AS both_returned, together_rate,
       (both_returned - either_returned * p) / sqrt(either_returned * p * (1 - p)) AS z_score
FROM rates WHERE both_returned >= 3 AND together_rate > p
