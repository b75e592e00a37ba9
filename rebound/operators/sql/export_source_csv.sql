-- Rows exported per source table: every row, repeats and NULL keys included.
SELECT 'order_items' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM order_items
UNION ALL SELECT 'customer_orders', CAST(count(*) AS BIGINT) FROM customer_orders
UNION ALL SELECT 'products', CAST(count(*) AS BIGINT) FROM products
UNION ALL SELECT 'users', CAST(count(*) AS BIGINT) FROM users
