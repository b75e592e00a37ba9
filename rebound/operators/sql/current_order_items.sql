-- The newest version of every item: latest time first, then the greater row.
SELECT id, order_id, user_id, product_id, inventory_item_id, status,
       created_at, shipped_at, delivered_at, returned_at, sale_price
FROM order_items
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY greatest(created_at, shipped_at, delivered_at, returned_at) DESC NULLS LAST,
             order_id DESC NULLS LAST, user_id DESC NULLS LAST, product_id DESC NULLS LAST,
             inventory_item_id DESC NULLS LAST, status DESC NULLS LAST, created_at DESC NULLS LAST,
             shipped_at DESC NULLS LAST, delivered_at DESC NULLS LAST, returned_at DESC NULLS LAST,
             sale_price DESC NULLS LAST
) = 1
