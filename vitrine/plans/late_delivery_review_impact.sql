-- Mean review score and low-score share by delivery outcome.
WITH classes AS (
    SELECT order_id,
           CASE WHEN order_delivered_customer_date IS NULL THEN 'undelivered'
                WHEN order_estimated_delivery_date IS NULL THEN 'no_estimate'
                WHEN CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE) THEN 'late'
                ELSE 'on_time' END AS delivery_class
    FROM order_headers
)
SELECT c.delivery_class, COUNT(*) AS reviews,
       CASE WHEN (COUNT(*)) <> 0 THEN ((2 * CAST(SUM(r.review_score) AS HUGEINT) * 10000 + CAST(COUNT(*) AS HUGEINT)) // (2 * CAST(COUNT(*) AS HUGEINT))) / 10000.0 END AS avg_score,
       CASE WHEN (COUNT(*)) <> 0 THEN ((2 * CAST(COUNT(*) FILTER (WHERE r.review_score <= 2) AS HUGEINT) * 10000 + CAST(COUNT(*) AS HUGEINT)) // (2 * CAST(COUNT(*) AS HUGEINT))) / 10000.0 END AS low_share
FROM classes c JOIN order_reviews r ON r.order_id = c.order_id
WHERE r.review_score IS NOT NULL
GROUP BY 1 ORDER BY 1
