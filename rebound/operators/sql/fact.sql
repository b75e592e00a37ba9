-- Item-level fact rows: items with a non-NULL id left-joined to every
-- matching order, product and account row, with helper columns for exact
-- money (cents as integers) used by the reports.
SELECT
    oi.id AS order_item_id,
    oi.order_id,
    oi.inventory_item_id,
    oi.status AS order_item_status,
    coalesce(oi.status = 'Returned', false) AS is_returned,
    coalesce(oi.status = 'Cancelled', false) AS is_cancelled,
    oi.product_id,
    p.name AS product_name,
    p.category AS product_category,
    p.brand,
    CAST(round(CAST(CAST(p.retail_price AS VARCHAR) AS DECIMAL(38, 22)), 2) AS DOUBLE) AS retail_price,
    CAST(round(CAST(CAST(oi.sale_price AS VARCHAR) AS DECIMAL(38, 22)), 2) AS DOUBLE) AS sale_price,
    oi.user_id,
    u.first_name,
    u.last_name,
    u.city AS customer_city,
    u.country AS customer_country,
    u.gender,
    o.created_at AS order_date,
    o.returned_at AS returned_date,
    CAST(date_trunc('month', timezone('UTC', o.created_at)) AS DATE) AS order_month,
    strftime(CAST(date_trunc('month', timezone('UTC', o.created_at)) AS DATE), '%Y-%m-%d') AS month,
    CAST(round(CAST(CAST(oi.sale_price AS VARCHAR) AS DECIMAL(38, 22)), 2) * 100 AS BIGINT) AS cents,
    oi.returned_at AS item_returned_at,
    p.department,
    p.distribution_center_id,
    u.traffic_source,
    CAST(floor(u.age / 10) * 10 AS BIGINT) AS age_band
FROM order_items oi
LEFT JOIN customer_orders o ON oi.order_id = o.order_id
LEFT JOIN products p ON oi.product_id = p.id
LEFT JOIN users u ON oi.user_id = u.id
WHERE oi.id IS NOT NULL
