-- Base-10 logarithms of spend per order and order count per person.
WITH customer_value AS (
    SELECT c.customer_unique_id AS customer,
           COUNT(DISTINCT o.order_id) AS no_of_orders,
           CAST(SUM(p.payment_value) AS DECIMAL(28,2)) AS total_order_value
    FROM order_headers o
    LEFT JOIN order_payments p ON o.order_id = p.order_id
    LEFT JOIN customers c ON c.customer_id = o.customer_id
    GROUP BY 1
)
SELECT customer,
       CASE WHEN total_order_value > 0 THEN log10(CAST(total_order_value AS DOUBLE) / no_of_orders) END AS log_basket_size,
       log10(CAST(no_of_orders AS DOUBLE)) AS log_no_of_orders
FROM customer_value WHERE customer IS NOT NULL
