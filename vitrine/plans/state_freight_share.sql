-- Items, item value, freight, freight's share of item value plus freight, and mean freight per item,
-- per customer state.
WITH per_state AS (
    SELECT c.customer_state, COUNT(*) AS items,
           CAST(SUM(i.price) AS DECIMAL(28,2)) AS item_value,
           CAST(SUM(i.freight_value) AS DECIMAL(28,2)) AS freight_value
    FROM order_items i
    LEFT JOIN order_headers o ON o.order_id = i.order_id
    LEFT JOIN customers c ON c.customer_id = o.customer_id
    GROUP BY 1
)
SELECT customer_state, items, item_value, freight_value,
       CASE WHEN item_value + freight_value <> 0 THEN
           ((2 * CAST(freight_value * 100 AS HUGEINT) * 10000 + CAST((item_value + freight_value) * 100 AS HUGEINT))
            // (2 * CAST((item_value + freight_value) * 100 AS HUGEINT))) / 10000.0 END AS freight_share,
       ((2 * CAST(freight_value * 100 AS HUGEINT) * 100 + CAST(items AS HUGEINT) * 100)
        // (2 * CAST(items AS HUGEINT) * 100)) / 100.0 AS mean_freight_per_item
FROM per_state
ORDER BY customer_state NULLS FIRST
