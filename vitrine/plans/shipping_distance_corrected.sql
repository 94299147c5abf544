-- Distance per shipment (order and seller).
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
),
customer_place AS (
    SELECT o.order_id, o.order_delivered_customer_date,
           l.zip_code_prefix AS customer_zip_code_prefix, l.latitude AS customer_latitude, l.longitude AS customer_longitude
    FROM order_headers o
    LEFT JOIN customers c ON c.customer_id = o.customer_id
    LEFT JOIN locations l ON l.zip_code_prefix = c.customer_zip_code_prefix
),
shipment_routes AS (
    SELECT sh.order_id, sh.seller_id, cp.order_delivered_customer_date,
           cp.customer_zip_code_prefix, cp.customer_latitude, cp.customer_longitude,
           l.zip_code_prefix AS seller_zip_code_prefix, l.latitude AS seller_latitude, l.longitude AS seller_longitude
    FROM (SELECT DISTINCT order_id, seller_id FROM order_items) sh
    LEFT JOIN customer_place cp ON cp.order_id = sh.order_id
    LEFT JOIN sellers s ON s.seller_id = sh.seller_id
    LEFT JOIN locations l ON l.zip_code_prefix = s.seller_zip_code_prefix
)
SELECT order_id, seller_id, customer_zip_code_prefix,
       sqrt(pow(customer_latitude - seller_latitude, 2) + pow(customer_longitude - seller_longitude, 2)) AS shipping_distance,
       customer_latitude, customer_longitude, seller_latitude, seller_longitude
FROM shipment_routes
ORDER BY shipping_distance DESC NULLS LAST, order_id, seller_id
