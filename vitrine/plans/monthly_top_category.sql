-- Best category per purchase month with its share of the month.
WITH item_category AS (
    SELECT i.order_id, i.price, n.product_category_name_english AS category
    FROM order_items i
    LEFT JOIN products p ON i.product_id = p.product_id
    LEFT JOIN category_names n ON p.product_category_name = n.product_category_name
),
monthly AS (
    SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS "month", ic.category, SUM(ic.price) AS revenue
    FROM order_headers o LEFT JOIN item_category ic ON o.order_id = ic.order_id
    GROUP BY 1, 2
),
ranked AS (
    SELECT *, SUM(revenue) OVER (PARTITION BY "month") AS total,
           RANK() OVER (PARTITION BY "month" ORDER BY revenue DESC NULLS LAST) AS rnk
    FROM monthly
)
SELECT "month", category AS product_category,
       CAST(revenue AS DECIMAL(28,2)) AS category_revenue_month,
       CAST(total AS DECIMAL(28,2)) AS total_revenue_month,
       CAST(CASE WHEN (total * 100) <> 0 THEN ((2 * CAST(revenue * 100 AS HUGEINT) * 100 + CAST(total * 100 AS HUGEINT)) // (2 * CAST(total * 100 AS HUGEINT))) / 100.0 END AS DECIMAL(10,2)) AS revenue_proportion_from_category
FROM ranked WHERE rnk = 1 AND category IS NOT NULL
ORDER BY "month", category_revenue_month DESC, product_category
