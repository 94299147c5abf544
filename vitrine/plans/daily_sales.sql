-- Payment revenue per purchase day.
WITH daily AS (
    SELECT strftime(o.order_purchase_timestamp, '%Y-%m-%d') AS "day",
           CAST(SUM(p.payment_value) AS DECIMAL(28,2)) AS revenue
    FROM order_headers o
    LEFT JOIN order_payments p ON o.order_id = p.order_id
    GROUP BY 1
)
SELECT * FROM daily ORDER BY "day"
