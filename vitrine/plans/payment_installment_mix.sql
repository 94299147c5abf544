-- Orders, payment rows and value per purchase month, payment type and installment count.
SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS "month", p.payment_type, p.payment_installments,
       COUNT(DISTINCT p.order_id) AS orders, COUNT(*) AS payments,
       CAST(SUM(p.payment_value) AS DECIMAL(28,2)) AS payment_value
FROM order_payments p JOIN order_headers o ON o.order_id = p.order_id
GROUP BY 1, 2, 3
ORDER BY 1, 2, 3
