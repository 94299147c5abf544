-- Month-over-month relative change in payment revenue.
WITH daily AS (
    SELECT strftime(o.order_purchase_timestamp, '%Y-%m-%d') AS "day",
           CAST(SUM(p.payment_value) AS DECIMAL(28,2)) AS revenue
    FROM order_headers o
    LEFT JOIN order_payments p ON o.order_id = p.order_id
    GROUP BY 1
),
monthly AS (
    SELECT substr("day", 1, 7) AS "month", CAST(SUM(revenue) AS DECIMAL(28,2)) AS revenue
    FROM daily GROUP BY 1
)
SELECT m."month", m.revenue, p.revenue AS previous_revenue,
       CASE WHEN (p.revenue * 100) <> 0 THEN sign((m.revenue - p.revenue) * 100) * sign(p.revenue * 100) * ((2 * CAST(abs((m.revenue - p.revenue) * 100) AS HUGEINT) * 10000 + CAST(abs(p.revenue * 100) AS HUGEINT)) // (2 * CAST(abs(p.revenue * 100) AS HUGEINT))) / 10000.0 END AS growth
FROM monthly m
LEFT JOIN monthly p ON p."month" = strftime(CAST(m."month" || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
ORDER BY m."month"
