-- Every item's status and whether it is exactly 'Returned'.
SELECT id AS order_item_id, status AS order_item_status,
       coalesce(status = 'Returned', false) AS is_returned
FROM order_items
