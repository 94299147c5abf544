-- One row per order; each measure is looked up by itself.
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
SELECT o.order_id, o.order_status, CAST(o.order_purchase_timestamp AS DATE) AS purchase_date,
       c.customer_unique_id AS customer, l.state_code,
       (SELECT COUNT(*) FROM order_items i WHERE i.order_id = o.order_id) AS items,
       (SELECT COUNT(DISTINCT seller_id) FROM order_items i WHERE i.order_id = o.order_id) AS sellers,
       (SELECT CAST(SUM(price) AS DECIMAL(28,2)) FROM order_items i WHERE i.order_id = o.order_id) AS items_value,
       (SELECT CAST(SUM(freight_value) AS DECIMAL(28,2)) FROM order_items i WHERE i.order_id = o.order_id) AS freight_value,
       (SELECT CAST(SUM(payment_value) AS DECIMAL(28,2)) FROM order_payments p WHERE p.order_id = o.order_id) AS paid_value,
       DATE_DIFF('day', CAST(o.order_purchase_timestamp AS DATE), CAST(o.order_delivered_customer_date AS DATE)) AS delivery_days,
       DATE_DIFF('day', CAST(o.order_estimated_delivery_date AS DATE), CAST(o.order_delivered_customer_date AS DATE)) AS days_late,
       (SELECT COUNT(review_score) FROM order_reviews r WHERE r.order_id = o.order_id) AS reviews,
       (SELECT CAST(SUM(review_score) AS BIGINT) FROM order_reviews r WHERE r.order_id = o.order_id) AS score_total
FROM order_headers o
LEFT JOIN customers c ON c.customer_id = o.customer_id
LEFT JOIN locations l ON l.zip_code_prefix = c.customer_zip_code_prefix
