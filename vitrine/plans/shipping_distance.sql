-- Seller-to-customer distance per paired row (literal self-join).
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
customer_side AS (
    SELECT i.order_id, l.zip_code_prefix AS customer_zip_code_prefix, l.latitude AS customer_latitude, l.longitude AS customer_longitude
    FROM order_payments p
    LEFT JOIN order_headers o ON o.order_id = p.order_id
    LEFT JOIN order_items i ON i.order_id = o.order_id
    LEFT JOIN customers c ON c.customer_id = o.customer_id
    LEFT JOIN locations l ON l.zip_code_prefix = c.customer_zip_code_prefix
),
seller_side AS (
    SELECT i.order_id, l.zip_code_prefix AS seller_zip_code_prefix, l.latitude AS seller_latitude, l.longitude AS seller_longitude
    FROM order_items i
    LEFT JOIN sellers s ON s.seller_id = i.seller_id
    LEFT JOIN locations l ON l.zip_code_prefix = s.seller_zip_code_prefix
)
SELECT cs.order_id, cs.customer_zip_code_prefix,
       sqrt(pow(cs.customer_latitude - ss.seller_latitude, 2) + pow(cs.customer_longitude - ss.seller_longitude, 2)) AS shipping_distance,
       cs.customer_latitude, cs.customer_longitude, ss.seller_latitude, ss.seller_longitude
FROM customer_side cs JOIN seller_side ss ON cs.order_id = ss.order_id
ORDER BY shipping_distance DESC NULLS LAST
