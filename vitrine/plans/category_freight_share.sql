-- Items, item value, freight, freight's share of item value plus freight, and mean freight per item,
-- per product category, highest share first.
WITH per_category AS (
    SELECT n.product_category_name_english AS product_category, COUNT(*) AS items,
           CAST(SUM(i.price) AS DECIMAL(28,2)) AS item_value,
           CAST(SUM(i.freight_value) AS DECIMAL(28,2)) AS freight_value
    FROM order_items i
    LEFT JOIN products p ON p.product_id = i.product_id
    LEFT JOIN category_names n ON n.product_category_name = p.product_category_name
    GROUP BY 1
)
SELECT product_category, items, item_value, freight_value,
       CASE WHEN item_value + freight_value <> 0 THEN
           ((2 * CAST(freight_value * 100 AS HUGEINT) * 10000 + CAST((item_value + freight_value) * 100 AS HUGEINT))
            // (2 * CAST((item_value + freight_value) * 100 AS HUGEINT))) / 10000.0 END AS freight_share,
       ((2 * CAST(freight_value * 100 AS HUGEINT) * 100 + CAST(items AS HUGEINT) * 100)
        // (2 * CAST(items AS HUGEINT) * 100)) / 100.0 AS mean_freight_per_item
FROM per_category
ORDER BY freight_share DESC NULLS LAST, product_category NULLS FIRST
