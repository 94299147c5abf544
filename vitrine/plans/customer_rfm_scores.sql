-- How recently, how often and for how much each person bought, each scored from 1 (worst) to 5.
WITH paid AS (
    SELECT order_id, SUM(payment_value) AS paid FROM order_payments GROUP BY 1
),
people AS (
    SELECT c.customer_unique_id AS customer,
           date_diff('day', MAX(CAST(o.order_purchase_timestamp AS DATE)),
                     (SELECT MAX(CAST(order_purchase_timestamp AS DATE)) FROM order_headers)) AS recency_days,
           COUNT(*) AS no_of_orders,
           SUM(p.paid) AS total_order_value
    FROM order_headers o
    JOIN customers c ON c.customer_id = o.customer_id
    LEFT JOIN paid p ON p.order_id = o.order_id
    GROUP BY 1
)
SELECT customer, CAST(recency_days AS INTEGER) AS recency_days, no_of_orders,
       CAST(total_order_value AS DECIMAL(28, 2)) AS total_order_value,
       CAST(1 + 5 * (RANK() OVER (ORDER BY recency_days DESC) - 1) // COUNT(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (RANK() OVER (ORDER BY no_of_orders) - 1) // COUNT(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (RANK() OVER (ORDER BY total_order_value NULLS FIRST) - 1) // COUNT(*) OVER () AS INTEGER)
           AS monetary_score
FROM people
