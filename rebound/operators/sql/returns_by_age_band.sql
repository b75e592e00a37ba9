-- Return rate, revenue lost and mean sale price per ten-year customer age band.
SELECT age_band,
       CAST(count(*) AS BIGINT) AS total_orders,
       CAST(count(*) FILTER (is_returned) AS BIGINT) AS total_returns,
       ((20000 * count(*) FILTER (is_returned) + count(*)) // (2 * count(*))) / 100.0::DOUBLE AS return_rate_pct,
       CAST(sum(CASE WHEN is_returned THEN cents ELSE 0 END) AS BIGINT) / 100.0::DOUBLE AS revenue_lost,
       sign(sum(cents)) * ((2 * abs(sum(cents)) + count(cents)) // (2 * count(cents))) / 100.0::DOUBLE AS avg_sale_price
FROM fact
GROUP BY age_band
ORDER BY return_rate_pct DESC, total_returns DESC, age_band ASC NULLS FIRST
