-- Category pairs of the same order, with their lift over chance.
WITH held AS (
    SELECT DISTINCT order_id, product_category_name_english AS category
    FROM order_items JOIN products USING (product_id) JOIN category_names USING (product_category_name)
    WHERE order_id IS NOT NULL AND product_category_name_english IS NOT NULL
), each AS (
    SELECT category, count(*) AS n FROM held GROUP BY category
), pairs AS (
    SELECT a.category AS category_a, b.category AS category_b, count(*) AS orders_together
    FROM held a JOIN held b ON a.order_id = b.order_id AND a.category < b.category GROUP BY ALL
)
SELECT category_a, category_b, orders_together, a.n AS orders_a, b.n AS orders_b,
       orders_together * (SELECT count(DISTINCT order_id) FROM held)::DOUBLE / (a.n * b.n) AS lift
FROM pairs JOIN each a ON a.category = category_a JOIN each b ON b.category = category_b
