-- Distinct orders and payment total per person.
WITH customer_value AS (
    SELECT c.customer_unique_id AS customer,
           COUNT(DISTINCT o.order_id) AS no_of_orders,
           CAST(SUM(p.payment_value) AS DECIMAL(28,2)) AS total_order_value
    FROM order_headers o
    LEFT JOIN order_payments p ON o.order_id = p.order_id
    LEFT JOIN customers c ON c.customer_id = o.customer_id
    GROUP BY 1
)
SELECT * FROM customer_value ORDER BY total_order_value DESC NULLS LAST, no_of_orders DESC, customer NULLS FIRST
