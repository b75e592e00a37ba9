-- Key values held by more than one row, with the number of distinct versions.
SELECT table_name, key_value, row_count, version_count FROM (
    SELECT 'order_items' AS table_name, id AS key_value, CAST(count(*) AS BIGINT) AS row_count,
           CAST(count(DISTINCT (id, order_id, user_id, product_id, inventory_item_id, status, created_at,
                                shipped_at, delivered_at, returned_at, sale_price)) AS BIGINT) AS version_count
    FROM order_items WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
    UNION ALL
    SELECT 'customer_orders', order_id, CAST(count(*) AS BIGINT),
           CAST(count(DISTINCT (order_id, user_id, status, gender, created_at, returned_at, shipped_at,
                                delivered_at, num_of_item)) AS BIGINT)
    FROM customer_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
    UNION ALL
    SELECT 'products', id, CAST(count(*) AS BIGINT),
           CAST(count(DISTINCT (id, cost, category, name, brand, retail_price, department, sku,
                                distribution_center_id)) AS BIGINT)
    FROM products WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
    UNION ALL
    SELECT 'users', id, CAST(count(*) AS BIGINT),
           CAST(count(DISTINCT (id, first_name, last_name, email, age, gender, state, street_address,
                                postal_code, city, country, latitude, longitude, traffic_source,
                                created_at)) AS BIGINT)
    FROM users WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
) t
ORDER BY table_name, key_value
