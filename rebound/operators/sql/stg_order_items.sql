-- The fact table's 21 columns.
SELECT order_item_id, order_id, inventory_item_id, order_item_status, is_returned, is_cancelled,
       product_id, product_name, product_category, brand, retail_price, sale_price, user_id,
       first_name, last_name, customer_city, customer_country, gender, order_date, returned_date,
       order_month
FROM fact
