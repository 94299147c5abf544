-- Orders whose payments differ from item prices plus freight.
WITH items AS (
    SELECT order_id, sum(price + freight_value) AS items_total
    FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id
), paid AS (
    SELECT order_id, sum(payment_value) AS paid_total
    FROM (SELECT DISTINCT * FROM order_payments) GROUP BY order_id
), status AS (
    SELECT order_id, min(order_status) AS order_status FROM order_headers GROUP BY order_id
)
SELECT order_id, order_status, items_total, paid_total,
       coalesce(paid_total, 0) - coalesce(items_total, 0) AS difference
FROM items FULL JOIN paid USING (order_id) LEFT JOIN status USING (order_id)
WHERE order_id IS NOT NULL AND coalesce(paid_total, 0) <> coalesce(items_total, 0)
