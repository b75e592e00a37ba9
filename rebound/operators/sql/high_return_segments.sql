-- Segments of sales with at least 10 items and a return count at least 3 standard
-- deviations above the overall rate, unless a wider segment scores as high.
, segments AS (
    SELECT 15 - grouping(product_category, brand, customer_country, gender) AS fixed,
           product_category, brand, customer_country, gender,
           count(*) AS total_items, count(*) FILTER (is_returned) AS returned_items
    FROM fact GROUP BY CUBE (product_category, brand, customer_country, gender)
), scored AS (
    SELECT s.*, (s.returned_items - s.total_items * p) / sqrt(s.total_items * p * (1 - p)) AS z_score
    FROM segments s, (SELECT returned_items / total_items::DOUBLE AS p FROM segments WHERE fixed = 0 AND total_items > 0)
    WHERE fixed > 0 AND p > 0 AND p < 1
)
SELECT concat_ws(',', CASE WHEN fixed & 8 > 0 THEN 'product_category' END, CASE WHEN fixed & 4 > 0 THEN 'brand' END,
                 CASE WHEN fixed & 2 > 0 THEN 'customer_country' END, CASE WHEN fixed & 1 > 0 THEN 'gender' END) AS fixed_by,
       product_category, brand, customer_country, gender,
       CAST(total_items AS BIGINT) AS total_items, CAST(returned_items AS BIGINT) AS returned_items, z_score
FROM scored s
WHERE total_items >= 10 AND z_score >= 3 AND NOT EXISTS (
    SELECT 1 FROM scored w
    WHERE w.fixed & s.fixed = w.fixed AND w.fixed <> s.fixed AND w.z_score >= s.z_score
      AND w.product_category IS NOT DISTINCT FROM CASE WHEN w.fixed & 8 > 0 THEN s.product_category END
      AND w.brand IS NOT DISTINCT FROM CASE WHEN w.fixed & 4 > 0 THEN s.brand END
      AND w.customer_country IS NOT DISTINCT FROM CASE WHEN w.fixed & 2 > 0 THEN s.customer_country END
      AND w.gender IS NOT DISTINCT FROM CASE WHEN w.fixed & 1 > 0 THEN s.gender END
)
