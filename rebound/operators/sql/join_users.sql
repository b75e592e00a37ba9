-- Kept items left-joined to every account row with their user id.
SELECT oi.id AS order_item_id, oi.user_id, u.first_name, u.last_name, u.city AS customer_city,
       u.country AS customer_country, u.gender
FROM order_items oi
LEFT JOIN users u ON oi.user_id = u.id
WHERE oi.id IS NOT NULL
