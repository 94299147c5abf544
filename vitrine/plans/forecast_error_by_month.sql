-- Spread of the delivery forecast error per purchase month.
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
SELECT strftime(payment_date, '%Y-%m') AS "month", COUNT(*) AS orders,
       quantile_cont(act_est_delivery_diff, 0.25) AS q1,
       quantile_cont(act_est_delivery_diff, 0.5) AS median,
       quantile_cont(act_est_delivery_diff, 0.75) AS q3,
       CASE WHEN (COUNT(*)) <> 0 THEN ((2 * CAST(SUM(abs(act_est_delivery_diff)) AS HUGEINT) * 10000 + CAST(COUNT(*) AS HUGEINT)) // (2 * CAST(COUNT(*) AS HUGEINT))) / 10000.0 END AS mean_abs_error
FROM forecast_error WHERE act_est_delivery_diff IS NOT NULL
GROUP BY 1 ORDER BY 1
