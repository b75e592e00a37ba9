-- Rank of each category by return rate and by revenue lost.
SELECT *,
       rate_rank - loss_rank AS rank_gap
FROM (
    SELECT *,
           CAST(rank() OVER (ORDER BY return_rate_pct DESC NULLS LAST) AS BIGINT) AS rate_rank,
           CAST(rank() OVER (ORDER BY revenue_lost DESC NULLS LAST) AS BIGINT) AS loss_rank
    FROM (
        SELECT product_category,
               CAST(count(*) AS BIGINT) AS total_orders,
               CAST(count(*) FILTER (is_returned) AS BIGINT) AS total_returns,
               ((20000 * count(*) FILTER (is_returned) + count(*)) // (2 * count(*))) / 100.0::DOUBLE AS return_rate_pct,
               CAST(sum(CASE WHEN is_returned THEN cents ELSE 0 END) AS BIGINT) / 100.0::DOUBLE AS revenue_lost,
               sign(sum(cents)) * ((2 * abs(sum(cents)) + count(cents)) // (2 * count(cents))) / 100.0::DOUBLE AS avg_sale_price
        FROM fact
        GROUP BY product_category
    ) c
) r
ORDER BY rate_rank, loss_rank, product_category ASC NULLS FIRST
