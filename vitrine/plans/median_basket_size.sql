-- Median spend per order of paying people, in currency units.
WITH customer_value AS (
    SELECT c.customer_unique_id AS customer,
           COUNT(DISTINCT o.order_id) AS no_of_orders,
           CAST(SUM(p.payment_value) AS DECIMAL(28,2)) AS total_order_value
    FROM order_headers o
    LEFT JOIN order_payments p ON o.order_id = p.order_id
    LEFT JOIN customers c ON c.customer_id = o.customer_id
    GROUP BY 1
),
baskets AS (
    SELECT customer, CASE WHEN (no_of_orders) <> 0 THEN ((2 * CAST(total_order_value * 100 AS HUGEINT) * 1 + CAST(no_of_orders AS HUGEINT)) // (2 * CAST(no_of_orders AS HUGEINT))) / 1.0 END AS basket_cents
    FROM customer_value WHERE customer IS NOT NULL AND total_order_value IS NOT NULL
)
SELECT quantile_cont(basket_cents, 0.5) / 100.0 AS median_basket_size FROM baskets
