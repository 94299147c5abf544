-- Delivered shipments per seller and the late share.
WITH shipments AS (
    SELECT DISTINCT i.order_id, i.seller_id,
           CAST(o.order_delivered_customer_date AS DATE) > CAST(o.order_estimated_delivery_date AS DATE) AS late
    FROM order_items i JOIN order_headers o ON o.order_id = i.order_id
    WHERE o.order_delivered_customer_date IS NOT NULL AND o.order_estimated_delivery_date IS NOT NULL
)
SELECT seller_id, COUNT(*) AS shipments, COUNT(*) FILTER (WHERE late) AS late_shipments,
       CASE WHEN (COUNT(*)) <> 0 THEN ((2 * CAST(COUNT(*) FILTER (WHERE late) AS HUGEINT) * 10000 + CAST(COUNT(*) AS HUGEINT)) // (2 * CAST(COUNT(*) AS HUGEINT))) / 10000.0 END AS late_rate
FROM shipments GROUP BY 1 ORDER BY 1
