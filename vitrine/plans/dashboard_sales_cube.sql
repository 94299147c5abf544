-- Item rows with month, state and category, grouped in all eight ways.
WITH locations_centres AS (
    SELECT geolocation_zip_code_prefix AS zip_code_prefix,
           AVG(geolocation_lat) AS latitude,
           AVG(geolocation_lng) AS longitude
    FROM geolocation
    GROUP BY 1
),
locations_ranked AS (
    SELECT c.zip_code_prefix, c.latitude, c.longitude, r.state, r.state_code, r.city,
           ROW_NUMBER() OVER (PARTITION BY c.zip_code_prefix
                              ORDER BY r.zip_code_end - r.zip_code_start, r.zip_code_start, r.state, r.state_code, r.city) AS pick
    FROM locations_centres c
    LEFT JOIN zip_ranges r ON c.zip_code_prefix BETWEEN r.zip_code_start AND r.zip_code_end
),
locations AS (
    SELECT zip_code_prefix, latitude, longitude, state, state_code, city FROM locations_ranked WHERE pick = 1
)
, sold AS (
    SELECT STRFTIME(o.order_purchase_timestamp, '%Y-%m') AS month, l.state_code,
           n.product_category_name_english AS product_category, i.price, o.order_id, c.customer_unique_id AS customer
    FROM order_items i
    JOIN order_headers o ON o.order_id = i.order_id
    LEFT JOIN customers c ON c.customer_id = o.customer_id
    LEFT JOIN locations l ON l.zip_code_prefix = c.customer_zip_code_prefix
    LEFT JOIN products p ON p.product_id = i.product_id
    LEFT JOIN category_names n ON n.product_category_name = p.product_category_name
)
SELECT GROUPING(month) = 0 AS by_month, GROUPING(state_code) = 0 AS by_state, GROUPING(product_category) = 0 AS by_category,
       month, state_code, product_category, COUNT(*) AS items, CAST(SUM(price) AS DECIMAL(28,2)) AS revenue,
       COUNT(DISTINCT order_id) AS orders, COUNT(DISTINCT customer) AS customers
FROM sold
GROUP BY CUBE (month, state_code, product_category)
HAVING COUNT(*) > 0
