-- Child rows, orphan rows and orphan keys per link between tables.
SELECT 'order_headers.customer_id' AS link,
       COUNT(*) AS child_rows,
       COUNT(*) FILTER (WHERE x.customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)) AS orphan_rows,
       COUNT(DISTINCT x.customer_id) FILTER (WHERE x.customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)) AS orphan_keys
FROM order_headers x WHERE x.customer_id IS NOT NULL
UNION ALL
SELECT 'order_items.order_id' AS link,
       COUNT(*) AS child_rows,
       COUNT(*) FILTER (WHERE x.order_id NOT IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL)) AS orphan_rows,
       COUNT(DISTINCT x.order_id) FILTER (WHERE x.order_id NOT IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL)) AS orphan_keys
FROM order_items x WHERE x.order_id IS NOT NULL
UNION ALL
SELECT 'order_payments.order_id' AS link,
       COUNT(*) AS child_rows,
       COUNT(*) FILTER (WHERE x.order_id NOT IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL)) AS orphan_rows,
       COUNT(DISTINCT x.order_id) FILTER (WHERE x.order_id NOT IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL)) AS orphan_keys
FROM order_payments x WHERE x.order_id IS NOT NULL
UNION ALL
SELECT 'order_reviews.order_id' AS link,
       COUNT(*) AS child_rows,
       COUNT(*) FILTER (WHERE x.order_id NOT IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL)) AS orphan_rows,
       COUNT(DISTINCT x.order_id) FILTER (WHERE x.order_id NOT IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL)) AS orphan_keys
FROM order_reviews x WHERE x.order_id IS NOT NULL
UNION ALL
SELECT 'order_items.product_id' AS link,
       COUNT(*) AS child_rows,
       COUNT(*) FILTER (WHERE x.product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)) AS orphan_rows,
       COUNT(DISTINCT x.product_id) FILTER (WHERE x.product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)) AS orphan_keys
FROM order_items x WHERE x.product_id IS NOT NULL
UNION ALL
SELECT 'order_items.seller_id' AS link,
       COUNT(*) AS child_rows,
       COUNT(*) FILTER (WHERE x.seller_id NOT IN (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL)) AS orphan_rows,
       COUNT(DISTINCT x.seller_id) FILTER (WHERE x.seller_id NOT IN (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL)) AS orphan_keys
FROM order_items x WHERE x.seller_id IS NOT NULL
UNION ALL
SELECT 'products.product_category_name' AS link,
       COUNT(*) AS child_rows,
       COUNT(*) FILTER (WHERE x.product_category_name NOT IN (SELECT product_category_name FROM category_names WHERE product_category_name IS NOT NULL)) AS orphan_rows,
       COUNT(DISTINCT x.product_category_name) FILTER (WHERE x.product_category_name NOT IN (SELECT product_category_name FROM category_names WHERE product_category_name IS NOT NULL)) AS orphan_keys
FROM products x WHERE x.product_category_name IS NOT NULL
UNION ALL
SELECT 'customers.customer_zip_code_prefix' AS link,
       COUNT(*) AS child_rows,
       COUNT(*) FILTER (WHERE x.customer_zip_code_prefix NOT IN (SELECT geolocation_zip_code_prefix FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL)) AS orphan_rows,
       COUNT(DISTINCT x.customer_zip_code_prefix) FILTER (WHERE x.customer_zip_code_prefix NOT IN (SELECT geolocation_zip_code_prefix FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL)) AS orphan_keys
FROM customers x WHERE x.customer_zip_code_prefix IS NOT NULL
UNION ALL
SELECT 'sellers.seller_zip_code_prefix' AS link,
       COUNT(*) AS child_rows,
       COUNT(*) FILTER (WHERE x.seller_zip_code_prefix NOT IN (SELECT geolocation_zip_code_prefix FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL)) AS orphan_rows,
       COUNT(DISTINCT x.seller_zip_code_prefix) FILTER (WHERE x.seller_zip_code_prefix NOT IN (SELECT geolocation_zip_code_prefix FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL)) AS orphan_keys
FROM sellers x WHERE x.seller_zip_code_prefix IS NOT NULL
ORDER BY link
