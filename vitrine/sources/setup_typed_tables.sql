-- Rows of every raw table, all kept.
SELECT 'order_headers' AS table_name, COUNT(*) AS row_count FROM order_headers
UNION ALL
SELECT 'customers' AS table_name, COUNT(*) AS row_count FROM customers
UNION ALL
SELECT 'order_items' AS table_name, COUNT(*) AS row_count FROM order_items
UNION ALL
SELECT 'order_payments' AS table_name, COUNT(*) AS row_count FROM order_payments
UNION ALL
SELECT 'order_reviews' AS table_name, COUNT(*) AS row_count FROM order_reviews
UNION ALL
SELECT 'products' AS table_name, COUNT(*) AS row_count FROM products
UNION ALL
SELECT 'sellers' AS table_name, COUNT(*) AS row_count FROM sellers
UNION ALL
SELECT 'geolocation' AS table_name, COUNT(*) AS row_count FROM geolocation
UNION ALL
SELECT 'zip_ranges' AS table_name, COUNT(*) AS row_count FROM zip_ranges
UNION ALL
SELECT 'category_names' AS table_name, COUNT(*) AS row_count FROM category_names
ORDER BY table_name
