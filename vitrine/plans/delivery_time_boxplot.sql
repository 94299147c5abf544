-- Quartiles, whiskers within 1.5 IQR and outliers of delivery days.
WITH delivery AS (
    SELECT order_id,
           CAST(order_purchase_timestamp AS DATE) AS payment_date,
           CAST(order_delivered_customer_date AS DATE) AS actual_date,
           CAST(date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_delivered_customer_date AS DATE)) AS INTEGER) AS payment_delivery_diff
    FROM order_headers
    WHERE order_purchase_timestamp IS NOT NULL AND order_delivered_customer_date IS NOT NULL
),
q AS (
    SELECT quantile_cont(payment_delivery_diff, 0.25) AS q1,
           quantile_cont(payment_delivery_diff, 0.5) AS median,
           quantile_cont(payment_delivery_diff, 0.75) AS q3
    FROM delivery
)
SELECT q.q1, q.median, q.q3,
       (SELECT MIN(payment_delivery_diff) FROM delivery WHERE payment_delivery_diff >= q.q1 - 1.5 * (q.q3 - q.q1)) AS low_whisker,
       (SELECT MAX(payment_delivery_diff) FROM delivery WHERE payment_delivery_diff <= q.q3 + 1.5 * (q.q3 - q.q1)) AS high_whisker,
       (SELECT COUNT(*) FROM delivery WHERE payment_delivery_diff < q.q1 - 1.5 * (q.q3 - q.q1)
                                         OR payment_delivery_diff > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM q
