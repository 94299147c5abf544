-- Quarter label per year carrying the revenue of the quarter's earliest month.
WITH month_revenue AS (
    SELECT year(o.order_purchase_timestamp) AS "year", month(o.order_purchase_timestamp) AS m,
           SUM(p.payment_value) AS revenue
    FROM order_headers o LEFT JOIN order_payments p ON o.order_id = p.order_id
    GROUP BY 1, 2
),
labelled AS (
    SELECT "year", 'Q' || CAST(CAST(ceil(m / 3.0) AS INTEGER) AS VARCHAR) AS quarter, m, revenue,
           ROW_NUMBER() OVER (PARTITION BY "year", 'Q' || CAST(CAST(ceil(m / 3.0) AS INTEGER) AS VARCHAR) ORDER BY m) AS pick
    FROM month_revenue
)
SELECT quarter, CAST("year" AS INTEGER) AS "year", CAST(revenue AS DECIMAL(28,2)) AS revenue
FROM labelled WHERE pick = 1 ORDER BY quarter, "year"
