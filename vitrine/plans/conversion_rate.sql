-- Share of people with more than one order.
WITH customer_value AS (
    SELECT c.customer_unique_id AS customer,
           COUNT(DISTINCT o.order_id) AS no_of_orders,
           CAST(SUM(p.payment_value) AS DECIMAL(28,2)) AS total_order_value
    FROM order_headers o
    LEFT JOIN order_payments p ON o.order_id = p.order_id
    LEFT JOIN customers c ON c.customer_id = o.customer_id
    GROUP BY 1
)
SELECT COUNT(*) AS customers,
       COUNT(*) FILTER (WHERE no_of_orders > 1) AS repeat_customers,
       CASE WHEN (COUNT(*)) <> 0 THEN ((2 * CAST(COUNT(*) FILTER (WHERE no_of_orders > 1) AS HUGEINT) * 10000 + CAST(COUNT(*) AS HUGEINT)) // (2 * CAST(COUNT(*) AS HUGEINT))) / 10000.0 END AS rate
FROM customer_value WHERE customer IS NOT NULL
