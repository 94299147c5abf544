-- Payment revenue per purchase day and lookup prefix.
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
SELECT CAST(o.order_purchase_timestamp AS DATE) AS "date", l.zip_code_prefix, l.latitude, l.longitude,
       CAST(SUM(p.payment_value) AS DECIMAL(28,2)) AS revenue
FROM customers c
LEFT JOIN locations l ON l.zip_code_prefix = c.customer_zip_code_prefix
LEFT JOIN order_headers o ON o.customer_id = c.customer_id
LEFT JOIN order_payments p ON p.order_id = o.order_id
WHERE CAST(o.order_purchase_timestamp AS DATE) IS NOT NULL
GROUP BY 1, 2, 3, 4
ORDER BY 1, 2 NULLS FIRST
