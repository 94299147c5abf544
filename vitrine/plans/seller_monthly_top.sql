-- Highest-grossing seller per purchase month, ties kept.
WITH monthly AS (
    SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS "month", i.seller_id, SUM(i.price) AS seller_revenue
    FROM order_items i JOIN order_headers o ON o.order_id = i.order_id
    GROUP BY 1, 2
),
ranked AS (
    SELECT *, MAX(seller_revenue) OVER (PARTITION BY "month") AS top,
              SUM(seller_revenue) OVER (PARTITION BY "month") AS month_revenue
    FROM monthly
)
SELECT "month", seller_id, CAST(seller_revenue AS DECIMAL(28,2)) AS seller_revenue,
       CAST(month_revenue AS DECIMAL(28,2)) AS month_revenue,
       CASE WHEN (month_revenue * 100) <> 0 THEN ((2 * CAST(seller_revenue * 100 AS HUGEINT) * 10000 + CAST(month_revenue * 100 AS HUGEINT)) // (2 * CAST(month_revenue * 100 AS HUGEINT))) / 10000.0 END AS share
FROM ranked WHERE seller_revenue = top ORDER BY "month", seller_id
