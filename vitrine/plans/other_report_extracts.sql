-- Data rows of each of the eleven exploratory dashboard extracts.
SELECT 'monthly_top_category' AS extract, (SELECT COUNT(*) FROM (
WITH item_category AS (
    SELECT i.order_id, i.price, n.product_category_name_english AS category
    FROM order_items i
    LEFT JOIN products p ON i.product_id = p.product_id
    LEFT JOIN category_names n ON p.product_category_name = n.product_category_name
),
monthly AS (
    SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS "month", ic.category, SUM(ic.price) AS revenue
    FROM order_headers o LEFT JOIN item_category ic ON o.order_id = ic.order_id
    GROUP BY 1, 2
),
ranked AS (
    SELECT *, SUM(revenue) OVER (PARTITION BY "month") AS total,
           RANK() OVER (PARTITION BY "month" ORDER BY revenue DESC NULLS LAST) AS rnk
    FROM monthly
)
SELECT "month", category AS product_category,
       CAST(revenue AS DECIMAL(28,2)) AS category_revenue_month,
       CAST(total AS DECIMAL(28,2)) AS total_revenue_month,
       CAST(CASE WHEN (total * 100) <> 0 THEN ((2 * CAST(revenue * 100 AS HUGEINT) * 100 + CAST(total * 100 AS HUGEINT)) // (2 * CAST(total * 100 AS HUGEINT))) / 100.0 END AS DECIMAL(10,2)) AS revenue_proportion_from_category
FROM ranked WHERE rnk = 1 AND category IS NOT NULL
ORDER BY "month", category_revenue_month DESC, product_category
)) AS row_count
UNION ALL
SELECT 'shipping_distance' AS extract, (SELECT COUNT(*) FROM (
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
)) AS row_count
UNION ALL
SELECT 'delivery_forecast_error' AS extract, (SELECT COUNT(*) FROM (
WITH forecast_error AS (
    SELECT order_id,
           CAST(order_purchase_timestamp AS DATE) AS payment_date,
           CAST(order_estimated_delivery_date AS DATE) AS estimated_date,
           CAST(order_delivered_customer_date AS DATE) AS actual_date,
           CAST(date_diff('day', CAST(order_estimated_delivery_date AS DATE), CAST(order_delivered_customer_date AS DATE)) AS INTEGER) AS act_est_delivery_diff,
           order_purchase_timestamp
    FROM order_headers
    WHERE order_delivered_customer_date IS NOT NULL
)
SELECT order_id, payment_date, estimated_date, actual_date, act_est_delivery_diff
FROM forecast_error ORDER BY order_purchase_timestamp, order_id
)) AS row_count
UNION ALL
SELECT 'quarterly_sales' AS extract, (SELECT COUNT(*) FROM (
WITH month_revenue AS (
    SELECT year(o.order_purchase_timestamp) AS "year", month(o.order_purchase_timestamp) AS m,
           SUM(p.payment_value) AS revenue
    FROM order_headers o LEFT JOIN order_payments p ON o.order_id = p.order_id
    GROUP BY 1, 2
),
labelled AS (
    SELECT "year", 'Q' || CAST(CAST(ceil(m / 3.0) AS INTEGER) AS VARCHAR) AS quarter, m, revenue,
           ROW_NUMBER() OVER (PARTITION BY "year", 'Q' || CAST(CAST(ceil(m / 3.0) AS INTEGER) AS VARCHAR) ORDER BY m) AS pick
    FROM month_revenue
)
SELECT quarter, CAST("year" AS INTEGER) AS "year", CAST(revenue AS DECIMAL(28,2)) AS revenue
FROM labelled WHERE pick = 1 ORDER BY quarter, "year"
)) AS row_count
UNION ALL
SELECT 'state_sales' AS extract, (SELECT COUNT(*) FROM (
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
SELECT l.state_code, MIN(l.state) AS state, CAST(SUM(p.payment_value) AS DECIMAL(28,2)) AS revenue
FROM customers c
LEFT JOIN order_headers o ON o.customer_id = c.customer_id
LEFT JOIN order_payments p ON p.order_id = o.order_id
LEFT JOIN locations l ON l.zip_code_prefix = c.customer_zip_code_prefix
GROUP BY l.state_code
ORDER BY l.state_code NULLS FIRST
)) AS row_count
UNION ALL
SELECT 'daily_zip_sales' AS extract, (SELECT COUNT(*) FROM (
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
)) AS row_count
UNION ALL
SELECT 'daily_score_distribution' AS extract, (SELECT COUNT(*) FROM (
WITH votes AS (
    SELECT CAST(o.order_purchase_timestamp AS DATE) AS "date", r.review_score AS score, COUNT(*) AS votes
    FROM order_headers o JOIN order_reviews r ON r.order_id = o.order_id
    WHERE r.review_score IS NOT NULL
    GROUP BY 1, 2
),
totals AS (SELECT *, SUM(votes) OVER (PARTITION BY "date") AS votes_day_total FROM votes)
SELECT "date", score, votes, CAST(votes_day_total AS BIGINT) AS votes_day_total,
       CASE WHEN (votes_day_total) <> 0 THEN ((2 * CAST(votes AS HUGEINT) * 10000 + CAST(votes_day_total AS HUGEINT)) // (2 * CAST(votes_day_total AS HUGEINT))) / 10000.0 END AS score_proportion
FROM totals ORDER BY "date", score
)) AS row_count
UNION ALL
SELECT 'seller_sales' AS extract, (SELECT COUNT(*) FROM (
SELECT s.seller_id AS seller, CAST(SUM(i.price) AS DECIMAL(28,2)) AS sales
FROM sellers s LEFT JOIN order_items i ON i.seller_id = s.seller_id
GROUP BY 1 ORDER BY sales DESC NULLS LAST, seller
)) AS row_count
UNION ALL
SELECT 'zip_weight_flow' AS extract, (SELECT COUNT(*) FROM (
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
    SELECT i.order_id, l.zip_code_prefix AS customer_zip_code_prefix, l.latitude AS customer_latitude,
           l.longitude AS customer_longitude, p.product_weight_g
    FROM products p
    LEFT JOIN order_items i ON i.product_id = p.product_id
    LEFT JOIN order_headers o ON o.order_id = i.order_id
    LEFT JOIN customers c ON c.customer_id = o.customer_id
    LEFT JOIN locations l ON l.zip_code_prefix = c.customer_zip_code_prefix
),
seller_side AS (
    SELECT i.order_id, l.zip_code_prefix AS seller_zip_code_prefix, l.latitude AS seller_latitude, l.longitude AS seller_longitude
    FROM order_items i
    LEFT JOIN sellers s ON s.seller_id = i.seller_id
    LEFT JOIN locations l ON l.zip_code_prefix = s.seller_zip_code_prefix
)
SELECT cs.customer_zip_code_prefix, cs.customer_latitude, cs.customer_longitude,
       ss.seller_zip_code_prefix, ss.seller_latitude, ss.seller_longitude,
       CAST(SUM(cs.product_weight_g) AS BIGINT) AS total_freight_value
FROM customer_side cs JOIN seller_side ss ON cs.order_id = ss.order_id
GROUP BY 1, 2, 3, 4, 5, 6
ORDER BY customer_zip_code_prefix NULLS FIRST, seller_zip_code_prefix NULLS FIRST
)) AS row_count
UNION ALL
SELECT 'zip_shipment_flow' AS extract, (SELECT COUNT(*) FROM (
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
    SELECT i.order_id, l.zip_code_prefix AS customer_zip_code_prefix, l.latitude AS customer_latitude,
           l.longitude AS customer_longitude, o.order_delivered_customer_date
    FROM order_headers o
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
SELECT cs.customer_zip_code_prefix, cs.customer_latitude, cs.customer_longitude,
       ss.seller_zip_code_prefix, ss.seller_latitude, ss.seller_longitude,
       COUNT(cs.order_delivered_customer_date) AS no_of_shipments
FROM customer_side cs JOIN seller_side ss ON cs.order_id = ss.order_id
GROUP BY 1, 2, 3, 4, 5, 6
ORDER BY customer_zip_code_prefix NULLS FIRST, seller_zip_code_prefix NULLS FIRST
)) AS row_count
UNION ALL
SELECT 'zip_freight_flow' AS extract, (SELECT COUNT(*) FROM (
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
    SELECT i.order_id, l.zip_code_prefix AS customer_zip_code_prefix, l.latitude AS customer_latitude,
           l.longitude AS customer_longitude, i.freight_value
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
SELECT cs.customer_zip_code_prefix, cs.customer_latitude, cs.customer_longitude,
       ss.seller_zip_code_prefix, ss.seller_latitude, ss.seller_longitude,
       CAST(SUM(cs.freight_value) AS DECIMAL(28,2)) AS total_freight_value
FROM customer_side cs JOIN seller_side ss ON cs.order_id = ss.order_id
GROUP BY 1, 2, 3, 4, 5, 6
ORDER BY customer_zip_code_prefix NULLS FIRST, seller_zip_code_prefix NULLS FIRST
)) AS row_count
ORDER BY extract
