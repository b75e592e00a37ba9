-- Each month's change of the return rate, split by category into an effect of
-- the category's own rate and one of its share of the sales.
, trend AS (
    SELECT month, product_category, count(*) AS n, count(*) FILTER (is_returned) AS k FROM fact WHERE month IS NOT NULL GROUP BY ALL
), months AS (
    SELECT month, lag(month) OVER (ORDER BY month) AS prev_month, n, k FROM (SELECT month, sum(n) AS n, sum(k) AS k FROM trend GROUP BY month) t
), pairs AS (
    SELECT DISTINCT m.month, m.prev_month, t.product_category FROM months m JOIN trend t ON t.month IN (m.month, m.prev_month) WHERE m.prev_month IS NOT NULL
), rates AS (
    SELECT p.*, coalesce(a.n, 0) / x.n::DOUBLE AS s1, coalesce(b.n, 0) / y.n::DOUBLE AS s0,
           100.0::DOUBLE * coalesce(a.k / a.n::DOUBLE, b.k / b.n::DOUBLE) AS r1, 100.0::DOUBLE * coalesce(b.k / b.n::DOUBLE, a.k / a.n::DOUBLE) AS r0,
           100.0::DOUBLE * x.k / x.n AS o1, 100.0::DOUBLE * y.k / y.n AS o0
    FROM pairs p
    JOIN months x ON x.month = p.month JOIN months y ON y.month = p.prev_month
    LEFT JOIN trend a ON a.month = p.month AND a.product_category IS NOT DISTINCT FROM p.product_category
    LEFT JOIN trend b ON b.month = p.prev_month AND b.product_category IS NOT DISTINCT FROM p.product_category
)
SELECT month, product_category, prev_month, (s1 + s0) / 2 * (r1 - r0) AS rate_effect_pp, (s1 - s0) * ((r1 + r0) / 2 - (o1 + o0) / 2) AS mix_effect_pp
FROM rates
