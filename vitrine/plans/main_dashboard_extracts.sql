-- Data rows of each of the six main dashboard extracts.
SELECT 'customer_order_value' AS extract, (SELECT COUNT(*) FROM (
WITH customer_value AS (
    SELECT c.customer_unique_id AS customer,
           COUNT(DISTINCT o.order_id) AS no_of_orders,
           CAST(SUM(p.payment_value) AS DECIMAL(28,2)) AS total_order_value
    FROM order_headers o
    LEFT JOIN order_payments p ON o.order_id = p.order_id
    LEFT JOIN customers c ON c.customer_id = o.customer_id
    GROUP BY 1
)
SELECT * FROM customer_value ORDER BY total_order_value DESC NULLS LAST, no_of_orders DESC, customer NULLS FIRST
)) AS row_count
UNION ALL
SELECT 'category_days_at_top' AS extract, (SELECT COUNT(*) FROM (
WITH item_category AS (
    SELECT i.order_id, i.price, n.product_category_name_english AS category
    FROM order_items i
    LEFT JOIN products p ON i.product_id = p.product_id
    LEFT JOIN category_names n ON p.product_category_name = n.product_category_name
),
daily AS (
    SELECT CAST(o.order_purchase_timestamp AS DATE) AS d, ic.category, SUM(ic.price) AS revenue
    FROM order_headers o
    LEFT JOIN item_category ic ON o.order_id = ic.order_id
    GROUP BY 1, 2
),
ranked AS (
    SELECT *, RANK() OVER (PARTITION BY d ORDER BY revenue DESC NULLS LAST) AS rnk
    FROM daily
)
SELECT category AS product_category,
       COUNT(*) AS no_of_days,
       CAST(SUM(revenue) AS DECIMAL(28,2)) AS total_revenue
FROM ranked
WHERE rnk = 1 AND category IS NOT NULL
GROUP BY category
ORDER BY no_of_days DESC, product_category
)) AS row_count
UNION ALL
SELECT 'delivery_time' AS extract, (SELECT COUNT(*) FROM (
WITH delivery AS (
    SELECT order_id,
           CAST(order_purchase_timestamp AS DATE) AS payment_date,
           CAST(order_delivered_customer_date AS DATE) AS actual_date,
           CAST(date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_delivered_customer_date AS DATE)) AS INTEGER) AS payment_delivery_diff
    FROM order_headers
    WHERE order_purchase_timestamp IS NOT NULL AND order_delivered_customer_date IS NOT NULL
)
SELECT * FROM delivery ORDER BY payment_date, order_id
)) AS row_count
UNION ALL
SELECT 'daily_sales' AS extract, (SELECT COUNT(*) FROM (
WITH daily AS (
    SELECT strftime(o.order_purchase_timestamp, '%Y-%m-%d') AS "day",
           CAST(SUM(p.payment_value) AS DECIMAL(28,2)) AS revenue
    FROM order_headers o
    LEFT JOIN order_payments p ON o.order_id = p.order_id
    GROUP BY 1
)
SELECT * FROM daily ORDER BY "day"
)) AS row_count
UNION ALL
SELECT 'daily_review_score' AS extract, (SELECT COUNT(*) FROM (
WITH daily_scores AS (
    SELECT CAST(o.order_purchase_timestamp AS DATE) AS "date",
           CASE WHEN (COUNT(*)) <> 0 THEN ((2 * CAST(SUM(r.review_score) AS HUGEINT) * 10000 + CAST(COUNT(*) AS HUGEINT)) // (2 * CAST(COUNT(*) AS HUGEINT))) / 10000.0 END AS avg_score
    FROM order_headers o JOIN order_reviews r ON r.order_id = o.order_id
    WHERE r.review_score IS NOT NULL
    GROUP BY 1
)
SELECT * FROM daily_scores ORDER BY "date"
)) AS row_count
UNION ALL
SELECT 'state_freight_flow' AS extract, (SELECT COUNT(*) FROM (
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
)) AS row_count
ORDER BY extract
