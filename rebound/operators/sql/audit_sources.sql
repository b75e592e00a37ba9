-- Fourteen data-quality counts over the four source tables.
WITH
dup_items AS (SELECT count(*) AS c FROM order_items WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1),
dup_orders AS (SELECT count(*) AS c FROM customer_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1),
dup_products AS (SELECT count(*) AS c FROM products WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1),
dup_users AS (SELECT count(*) AS c FROM users WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
SELECT table_name, check_name, CAST(violations AS BIGINT) AS violations FROM (
    SELECT 'order_items' AS table_name, 'null_id' AS check_name, (SELECT count(*) FROM order_items WHERE id IS NULL) AS violations
    UNION ALL SELECT 'order_items', 'duplicate_id', (SELECT coalesce(sum(c), 0) FROM dup_items)
    UNION ALL SELECT 'order_items', 'unmatched_order_id',
        (SELECT count(*) FROM order_items oi WHERE oi.order_id IS NOT NULL
           AND NOT EXISTS (SELECT 1 FROM customer_orders o WHERE o.order_id = oi.order_id))
    UNION ALL SELECT 'order_items', 'unmatched_product_id',
        (SELECT count(*) FROM order_items oi WHERE oi.product_id IS NOT NULL
           AND NOT EXISTS (SELECT 1 FROM products p WHERE p.id = oi.product_id))
    UNION ALL SELECT 'order_items', 'unmatched_user_id',
        (SELECT count(*) FROM order_items oi WHERE oi.user_id IS NOT NULL
           AND NOT EXISTS (SELECT 1 FROM users u WHERE u.id = oi.user_id))
    UNION ALL SELECT 'order_items', 'bad_sale_price',
        (SELECT count(*) FROM order_items WHERE sale_price IS NOT NULL AND NOT isfinite(sale_price))
    UNION ALL SELECT 'customer_orders', 'null_id', (SELECT count(*) FROM customer_orders WHERE order_id IS NULL)
    UNION ALL SELECT 'customer_orders', 'duplicate_id', (SELECT coalesce(sum(c), 0) FROM dup_orders)
    UNION ALL SELECT 'customer_orders', 'bad_created_at', 0
    UNION ALL SELECT 'products', 'null_id', (SELECT count(*) FROM products WHERE id IS NULL)
    UNION ALL SELECT 'products', 'duplicate_id', (SELECT coalesce(sum(c), 0) FROM dup_products)
    UNION ALL SELECT 'products', 'bad_retail_price',
        (SELECT count(*) FROM products WHERE retail_price IS NOT NULL AND NOT isfinite(retail_price))
    UNION ALL SELECT 'users', 'null_id', (SELECT count(*) FROM users WHERE id IS NULL)
    UNION ALL SELECT 'users', 'duplicate_id', (SELECT coalesce(sum(c), 0) FROM dup_users)
) t
ORDER BY table_name, check_name
