-- Calendar days from purchase to delivery per delivered order.
WITH delivery AS (
    SELECT order_id,
           CAST(order_purchase_timestamp AS DATE) AS payment_date,
           CAST(order_delivered_customer_date AS DATE) AS actual_date,
           CAST(date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_delivered_customer_date AS DATE)) AS INTEGER) AS payment_delivery_diff
    FROM order_headers
    WHERE order_purchase_timestamp IS NOT NULL AND order_delivered_customer_date IS NOT NULL
)
SELECT * FROM delivery ORDER BY payment_date, order_id
