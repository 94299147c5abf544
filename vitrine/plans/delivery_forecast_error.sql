-- Actual minus estimated delivery day per delivered order.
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
