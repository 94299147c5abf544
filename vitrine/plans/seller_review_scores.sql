-- Reviews, mean score and low-score share per seller, each review once per distinct seller of its order.
WITH shipments AS (SELECT DISTINCT order_id, seller_id FROM order_items)
SELECT s.seller_id, COUNT(*) AS reviews,
       CASE WHEN COUNT(*) <> 0 THEN ((2 * CAST(SUM(r.review_score) AS HUGEINT) * 10000 + CAST(COUNT(*) AS HUGEINT)) // (2 * CAST(COUNT(*) AS HUGEINT))) / 10000.0 END AS avg_score,
       CASE WHEN COUNT(*) <> 0 THEN ((2 * CAST(COUNT(*) FILTER (WHERE r.review_score <= 2) AS HUGEINT) * 10000 + CAST(COUNT(*) AS HUGEINT)) // (2 * CAST(COUNT(*) AS HUGEINT))) / 10000.0 END AS low_share
FROM shipments s JOIN order_reviews r ON r.order_id = s.order_id
WHERE r.review_score IS NOT NULL
GROUP BY 1
ORDER BY avg_score, seller_id
