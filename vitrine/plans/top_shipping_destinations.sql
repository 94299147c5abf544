-- The ten customer states receiving the most freight.
WITH flow AS (
    SELECT c.customer_state, s.seller_state, SUM(i.freight_value) AS total
    FROM order_items i
    LEFT JOIN order_headers o ON o.order_id = i.order_id
    LEFT JOIN customers c ON c.customer_id = o.customer_id
    LEFT JOIN sellers s ON s.seller_id = i.seller_id
    GROUP BY 1, 2
)
SELECT customer_state, CAST(SUM(total) AS DECIMAL(28,2)) AS total_freight_value
FROM flow GROUP BY 1
ORDER BY total_freight_value DESC NULLS LAST, customer_state NULLS FIRST
LIMIT 10
