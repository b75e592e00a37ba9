-- Every item's status and whether it is exactly 'Cancelled'.
SELECT id AS order_item_id, status AS order_item_status,
       coalesce(status = 'Cancelled', false) AS is_cancelled
FROM order_items
