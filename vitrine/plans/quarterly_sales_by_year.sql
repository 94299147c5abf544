-- Quarter revenue side by side for 2016, 2017 and 2018.
WITH month_revenue AS (
    SELECT year(o.order_purchase_timestamp) AS "year", month(o.order_purchase_timestamp) AS m,
           SUM(p.payment_value) AS revenue
    FROM order_headers o LEFT JOIN order_payments p ON o.order_id = p.order_id
    GROUP BY 1, 2
),
quarters AS (
    SELECT 'Q' || CAST(CAST(ceil(m / 3.0) AS INTEGER) AS VARCHAR) AS quarter, CAST("year" AS INTEGER) AS "year", CAST(SUM(revenue) AS DECIMAL(28,2)) AS revenue
    FROM month_revenue GROUP BY 1, 2
)
SELECT quarter,
       CAST(SUM(revenue) FILTER (WHERE "year" = 2016) AS DECIMAL(28,2)) AS y2016,
       CAST(SUM(revenue) FILTER (WHERE "year" = 2017) AS DECIMAL(28,2)) AS y2017,
       CAST(SUM(revenue) FILTER (WHERE "year" = 2018) AS DECIMAL(28,2)) AS y2018
FROM quarters GROUP BY quarter ORDER BY quarter
