-- Mean total payments of paying customers, half up to cents.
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
       CAST(CASE WHEN (COUNT(*)) <> 0 THEN ((2 * CAST(SUM(total_order_value) * 100 AS HUGEINT) * 1 + CAST(COUNT(*) AS HUGEINT)) // (2 * CAST(COUNT(*) AS HUGEINT))) / 1.0 END / 100 AS DECIMAL(28,2)) AS clv
FROM customer_value WHERE customer IS NOT NULL AND total_order_value IS NOT NULL
