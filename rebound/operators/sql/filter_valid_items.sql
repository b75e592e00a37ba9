-- Order items with a non-NULL id.
SELECT * FROM order_items WHERE id IS NOT NULL
