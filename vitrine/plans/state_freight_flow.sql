-- Freight per state pair with items paired within orders (literal self-join).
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
centroids AS (
    SELECT state_code, MIN(state) AS state, AVG(latitude) AS state_lat, AVG(longitude) AS state_lng
    FROM locations GROUP BY state_code
),
customer_side AS (
    SELECT i.order_id, c.customer_state, i.freight_value
    FROM order_headers o
    LEFT JOIN order_items i ON i.order_id = o.order_id
    LEFT JOIN customers c ON c.customer_id = o.customer_id
),
seller_side AS (
    SELECT i.order_id, s.seller_state
    FROM order_items i LEFT JOIN sellers s ON s.seller_id = i.seller_id
),
flow AS (
    SELECT cs.customer_state, ss.seller_state, SUM(cs.freight_value) AS total
    FROM customer_side cs JOIN seller_side ss ON cs.order_id = ss.order_id
    GROUP BY 1, 2
)
SELECT f.customer_state, f.seller_state,
       cc.state_lat AS customer_state_lat, cc.state_lng AS customer_state_lng,
       sc.state_lat AS seller_state_lat, sc.state_lng AS seller_state_lng,
       CAST(f.total AS DECIMAL(28,2)) AS total_freight_value
FROM flow f
LEFT JOIN centroids cc ON cc.state_code = f.customer_state
LEFT JOIN centroids sc ON sc.state_code = f.seller_state
ORDER BY f.customer_state NULLS FIRST, f.seller_state NULLS FIRST
