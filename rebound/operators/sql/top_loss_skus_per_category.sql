-- Within each category, the 5 products (with at least 10 items) losing the
-- most revenue to returns.
SELECT * FROM (
    SELECT *,
           CAST(row_number() OVER (PARTITION BY product_category
                                   ORDER BY revenue_lost DESC NULLS LAST, product_id ASC NULLS LAST,
                                            product_name ASC NULLS LAST) AS BIGINT) AS loss_rank
    FROM (
        SELECT product_category, product_id, product_name,
               CAST(count(*) AS BIGINT) AS total_orders,
               CAST(count(*) FILTER (is_returned) AS BIGINT) AS total_returns,
               ((20000 * count(*) FILTER (is_returned) + count(*)) // (2 * count(*))) / 100.0::DOUBLE AS return_rate_pct,
               CAST(sum(CASE WHEN is_returned THEN cents ELSE 0 END) AS BIGINT) / 100.0::DOUBLE AS revenue_lost
        FROM fact
        GROUP BY product_category, product_id, product_name
        HAVING count(*) >= 10
    ) g
) r
WHERE loss_rank <= 5
ORDER BY product_category ASC NULLS FIRST, loss_rank
