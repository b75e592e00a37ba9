-- Known returns by 2026-01-01 of each order month, carried on by the growth of
-- earlier months from each age (in calendar months) to the next.
, sales AS (
    SELECT order_month, is_returned AND item_returned_at < TIMESTAMPTZ '2026-01-01 00:00:00+00' AS known,
           greatest(0, datediff('month', order_month, CAST(timezone('UTC', item_returned_at) AS DATE))) AS age,
           datediff('month', order_month, DATE '2026-01-01') - 1 AS reached
    FROM fact WHERE order_month < DATE '2026-01-01'
), triangle AS (
    SELECT m.order_month, m.reached, a.age,
           (SELECT count(*) FROM sales s WHERE s.order_month = m.order_month AND s.known AND s.age <= a.age) AS returned
    FROM (SELECT DISTINCT order_month, reached FROM sales) m JOIN range(0, 2000) a(age) ON a.age <= m.reached
), growth AS (
    SELECT a.age, CASE WHEN sum(a.returned) > 0 THEN sum(b.returned) / sum(a.returned)::DOUBLE ELSE 1 END AS g
    FROM triangle a JOIN triangle b ON a.order_month = b.order_month AND b.age = a.age + 1
    GROUP BY a.age
), months AS (
    SELECT order_month, reached, count(*) AS total_items, count(*) FILTER (known) AS known_returns FROM sales GROUP BY ALL
)
SELECT strftime(order_month, '%Y-%m-%d') AS month, CAST(total_items AS BIGINT) AS total_items, CAST(known_returns AS BIGINT) AS known_returns,
       known_returns * f AS projected_returns, 100 * known_returns * f / total_items AS projected_rate_pct
FROM (SELECT *, coalesce((SELECT product(g) FROM growth WHERE age >= reached), 1) AS f FROM months) p
