-- Undelivered orders whose estimated day lies before the latest purchase day.
WITH today AS (SELECT MAX(CAST(order_purchase_timestamp AS DATE)) AS d FROM order_headers)
SELECT o.order_id, o.order_status,
       CAST(o.order_estimated_delivery_date AS DATE) AS estimated_date,
       DATE_DIFF('day', CAST(o.order_estimated_delivery_date AS DATE), today.d) AS days_overdue,
       o.order_delivered_carrier_date IS NOT NULL AS handed_over,
       COALESCE((SELECT LIST(DISTINCT i.seller_id ORDER BY i.seller_id) FROM order_items i
                 WHERE i.order_id = o.order_id AND i.seller_id IS NOT NULL), []) AS seller_ids
FROM order_headers o, today
WHERE o.order_delivered_customer_date IS NULL
  AND COALESCE(o.order_status, '') NOT IN ('delivered', 'canceled', 'unavailable')
  AND CAST(o.order_estimated_delivery_date AS DATE) < today.d
ORDER BY days_overdue DESC, o.order_id
