-- Expected returns per product in each of the eight weeks from 2025-10-01, from
-- the share of a category's items still out at each age that came back in that week.
, sales AS (
    SELECT product_id, product_category,
           (epoch_us(TIMESTAMPTZ '2025-10-01 00:00:00+00') - epoch_us(order_date)) // 604800000000 AS age,
           CASE WHEN is_returned AND item_returned_at < TIMESTAMPTZ '2025-10-01 00:00:00+00'
                THEN greatest(0, floor((epoch_us(item_returned_at) - epoch_us(order_date)) / 604800000000.0)) END AS back
    FROM fact WHERE order_date < TIMESTAMPTZ '2025-10-01 00:00:00+00'
), groups AS (
    SELECT product_category, age, back, count(*) AS n FROM sales GROUP BY ALL
), chances AS (
    SELECT c.product_category, a.elapsed,
           coalesce(sum(n) FILTER (back = a.elapsed) / sum(n)::DOUBLE, 0) AS h
    FROM (SELECT DISTINCT product_category FROM groups) c, range(0, 1000) a(elapsed), groups g
    WHERE g.product_category IS NOT DISTINCT FROM c.product_category AND g.age > a.elapsed AND (g.back IS NULL OR g.back >= a.elapsed)
    GROUP BY ALL
), ahead AS (
    SELECT g.product_category, g.age, k.week,
           coalesce((SELECT h FROM chances c WHERE c.product_category IS NOT DISTINCT FROM g.product_category AND c.elapsed = g.age + k.week - 1), 0)
           * coalesce((SELECT product(1 - h) FROM chances c WHERE c.product_category IS NOT DISTINCT FROM g.product_category
                       AND c.elapsed >= g.age AND c.elapsed < g.age + k.week - 1), 1) AS share
    FROM (SELECT DISTINCT product_category, age FROM groups WHERE back IS NULL) g, range(1, 9) k(week)
)
SELECT s.product_id, CAST(DATE '2025-10-01' + CAST(7 * (week - 1) AS INTEGER) AS DATE) AS week_start, sum(share) AS expected_returns
FROM sales s JOIN ahead a ON s.product_category IS NOT DISTINCT FROM a.product_category AND s.age = a.age
WHERE s.back IS NULL AND s.product_id IS NOT NULL
GROUP BY ALL
