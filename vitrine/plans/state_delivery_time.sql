-- Orders, median delivery days and late share per lookup state code.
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
SELECT l.state_code, COUNT(*) AS orders,
       quantile_cont(date_diff('day', CAST(o.order_purchase_timestamp AS DATE), CAST(o.order_delivered_customer_date AS DATE)), 0.5) AS median_days,
       COUNT(*) FILTER (WHERE o.order_estimated_delivery_date IS NOT NULL
                          AND CAST(o.order_delivered_customer_date AS DATE) > CAST(o.order_estimated_delivery_date AS DATE)) AS late_orders,
       CASE WHEN (COUNT(*)) <> 0 THEN ((2 * CAST(COUNT(*) FILTER (WHERE o.order_estimated_delivery_date IS NOT NULL AND CAST(o.order_delivered_customer_date AS DATE) > CAST(o.order_estimated_delivery_date AS DATE)) AS HUGEINT) * 10000 + CAST(COUNT(*) AS HUGEINT)) // (2 * CAST(COUNT(*) AS HUGEINT))) / 10000.0 END AS late_rate
FROM order_headers o
LEFT JOIN customers c ON c.customer_id = o.customer_id
LEFT JOIN locations l ON l.zip_code_prefix = c.customer_zip_code_prefix
WHERE o.order_purchase_timestamp IS NOT NULL AND o.order_delivered_customer_date IS NOT NULL
GROUP BY 1 ORDER BY 1 NULLS FIRST
