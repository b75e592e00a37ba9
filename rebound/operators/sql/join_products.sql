-- Kept items left-joined to every product row with their product id.
SELECT oi.id AS order_item_id, oi.product_id, p.name AS product_name, p.category AS product_category,
       p.brand,
       CAST(round(CAST(CAST(p.retail_price AS VARCHAR) AS DECIMAL(38, 22)), 2) AS DOUBLE) AS retail_price
FROM order_items oi
LEFT JOIN products p ON oi.product_id = p.id
WHERE oi.id IS NOT NULL
