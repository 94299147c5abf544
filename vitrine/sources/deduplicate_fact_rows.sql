-- Rows before and after removing exact repeats.
SELECT 'geolocation' AS table_name, (SELECT COUNT(*) FROM geolocation) AS rows_in, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM geolocation)) AS rows_out
UNION ALL
SELECT 'order_items' AS table_name, (SELECT COUNT(*) FROM order_items) AS rows_in, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_items)) AS rows_out
UNION ALL
SELECT 'order_payments' AS table_name, (SELECT COUNT(*) FROM order_payments) AS rows_in, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_payments)) AS rows_out
UNION ALL
SELECT 'order_reviews' AS table_name, (SELECT COUNT(*) FROM order_reviews) AS rows_in, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_reviews)) AS rows_out
ORDER BY table_name
