-- Days from purchase to carrier handover per seller state, and the share after the shipping limit.
WITH shipments AS (
    SELECT order_id, seller_id, min(shipping_limit_date) AS ship_by FROM order_items GROUP BY order_id, seller_id
), handed AS (
    SELECT seller_state, order_delivered_carrier_date > ship_by AS late,
           date_diff('day', order_purchase_timestamp::DATE, order_delivered_carrier_date::DATE) AS days
    FROM shipments JOIN order_headers USING (order_id) LEFT JOIN sellers USING (seller_id)
    WHERE order_delivered_carrier_date IS NOT NULL
)
SELECT seller_state, count(*) AS shipments, median(days) AS median_days, count_if(late) AS late_shipments,
       round(count_if(late) / count(*), 4) AS late_share
FROM handed GROUP BY seller_state
