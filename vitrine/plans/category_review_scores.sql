-- Mean review score per category, each order once per distinct category.
WITH item_category AS (
    SELECT i.order_id, i.price, n.product_category_name_english AS category
    FROM order_items i
    LEFT JOIN products p ON i.product_id = p.product_id
    LEFT JOIN category_names n ON p.product_category_name = n.product_category_name
),
order_categories AS (SELECT DISTINCT order_id, category FROM item_category)
SELECT oc.category AS product_category, COUNT(*) AS reviews,
       CASE WHEN (COUNT(*)) <> 0 THEN ((2 * CAST(SUM(r.review_score) AS HUGEINT) * 10000 + CAST(COUNT(*) AS HUGEINT)) // (2 * CAST(COUNT(*) AS HUGEINT))) / 10000.0 END AS avg_score
FROM order_categories oc JOIN order_reviews r ON r.order_id = oc.order_id
WHERE r.review_score IS NOT NULL
GROUP BY 1
ORDER BY avg_score, product_category NULLS FIRST
