-- Rows of the nine tables a full refresh stores.
SELECT 'raw.order_items' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM order_items
UNION ALL SELECT 'raw.orders', CAST(count(*) AS BIGINT) FROM customer_orders
UNION ALL SELECT 'raw.products', CAST(count(*) AS BIGINT) FROM products
UNION ALL SELECT 'raw.users', CAST(count(*) AS BIGINT) FROM users
UNION ALL SELECT 'staging.stg_order_items', CAST(count(*) AS BIGINT) FROM fact
UNION ALL SELECT 'mart.return_trends', CAST(count(*) AS BIGINT)
    FROM (SELECT month FROM fact GROUP BY month) t
UNION ALL SELECT 'mart.returns_by_category', CAST(count(*) AS BIGINT)
    FROM (SELECT product_category FROM fact GROUP BY product_category) t
UNION ALL SELECT 'mart.high_return_skus', CAST(count(*) AS BIGINT)
    FROM (SELECT product_id FROM fact GROUP BY product_id, product_name HAVING count(*) >= 10) t
UNION ALL SELECT 'mart.top_returning_customers', CAST(count(*) AS BIGINT)
    FROM (SELECT user_id FROM fact GROUP BY user_id, first_name, last_name, gender
          HAVING count(*) FILTER (is_returned) > 0) t
