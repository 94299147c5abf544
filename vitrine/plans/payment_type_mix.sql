-- Payments per purchase month and type with the type's share of the month's value.
WITH mix AS (
    SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS "month", p.payment_type,
           COUNT(*) AS payments, CAST(SUM(p.payment_value) AS DECIMAL(28,2)) AS payment_value
    FROM order_payments p JOIN order_headers o ON o.order_id = p.order_id
    GROUP BY 1, 2
),
totals AS (SELECT *, SUM(payment_value) OVER (PARTITION BY "month") AS total FROM mix)
SELECT "month", payment_type, payments, payment_value,
       CASE WHEN (total * 100) <> 0 THEN ((2 * CAST(payment_value * 100 AS HUGEINT) * 10000 + CAST(total * 100 AS HUGEINT)) // (2 * CAST(total * 100 AS HUGEINT))) / 10000.0 END AS value_share
FROM totals ORDER BY "month", payment_type
