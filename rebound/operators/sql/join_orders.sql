-- Kept items left-joined to every order row with their order id.
SELECT oi.id AS order_item_id, oi.order_id, o.created_at AS order_date, o.returned_at AS returned_date
FROM order_items oi
LEFT JOIN customer_orders o ON oi.order_id = o.order_id
WHERE oi.id IS NOT NULL
