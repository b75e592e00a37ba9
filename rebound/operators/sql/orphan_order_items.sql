-- Items (non-NULL id) with an order, product or account reference that
-- matches nothing; NULL references are never flagged.
SELECT order_item_id, order_id, product_id, user_id, missing_order, missing_product, missing_user
FROM (
    SELECT oi.id AS order_item_id, oi.order_id, oi.product_id, oi.user_id,
           oi.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customer_orders o WHERE o.order_id = oi.order_id) AS missing_order,
           oi.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.id = oi.product_id) AS missing_product,
           oi.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users u WHERE u.id = oi.user_id) AS missing_user
    FROM order_items oi
    WHERE oi.id IS NOT NULL
) t
WHERE missing_order OR missing_product OR missing_user
