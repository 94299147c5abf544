-- Running revenue before and after each month.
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
SELECT "month", revenue,
       CAST(COALESCE(SUM(COALESCE(revenue, 0)) OVER (ORDER BY "month" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS DECIMAL(28,2)) AS opening,
       CAST(SUM(COALESCE(revenue, 0)) OVER (ORDER BY "month" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS closing
FROM monthly ORDER BY "month"
