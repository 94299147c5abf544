-- Days at the top per category: rank categories within each purchase day by item revenue.
WITH item_category AS (
    SELECT i.order_id, i.price, n.product_category_name_english AS category
    FROM order_items i
    LEFT JOIN products p ON i.product_id = p.product_id
    LEFT JOIN category_names n ON p.product_category_name = n.product_category_name
),
daily AS (
    SELECT CAST(o.order_purchase_timestamp AS DATE) AS d, ic.category, SUM(ic.price) AS revenue
    FROM order_headers o
    LEFT JOIN item_category ic ON o.order_id = ic.order_id
    GROUP BY 1, 2
),
ranked AS (
    SELECT *, RANK() OVER (PARTITION BY d ORDER BY revenue DESC NULLS LAST) AS rnk
    FROM daily
)
SELECT category AS product_category,
       COUNT(*) AS no_of_days,
       CAST(SUM(revenue) AS DECIMAL(28,2)) AS total_revenue
FROM ranked
WHERE rnk = 1 AND category IS NOT NULL
GROUP BY category
ORDER BY no_of_days DESC, product_category
