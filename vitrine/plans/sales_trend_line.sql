-- Least-squares line through daily payment revenue.
WITH daily AS (
    SELECT strftime(o.order_purchase_timestamp, '%Y-%m-%d') AS "day",
           CAST(SUM(p.payment_value) AS DECIMAL(28,2)) AS revenue
    FROM order_headers o
    LEFT JOIN order_payments p ON o.order_id = p.order_id
    GROUP BY 1
),
points AS (
    SELECT CAST(date_diff('day', DATE '2016-09-04', CAST("day" AS DATE)) AS DOUBLE) AS x, CAST(revenue AS DOUBLE) AS y
    FROM daily WHERE revenue IS NOT NULL
)
SELECT COUNT(*) AS days, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       CASE WHEN var_pop(x) = 0 THEN NULL WHEN var_pop(y) = 0 THEN 1.0 ELSE regr_r2(y, x) END AS r2
FROM points
