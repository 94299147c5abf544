-- Item revenue per seller row.
SELECT s.seller_id AS seller, CAST(SUM(i.price) AS DECIMAL(28,2)) AS sales
FROM sellers s LEFT JOIN order_items i ON i.seller_id = s.seller_id
GROUP BY 1 ORDER BY sales DESC NULLS LAST, seller
