-- Typed orders with the approval text parsed when it has the standard form.
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       CASE WHEN regexp_matches(regexp_replace(order_approved_at, '^\s+|\s+$', '', 'g'), '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$')
            THEN try_strptime(regexp_replace(order_approved_at, '^\s+|\s+$', '', 'g'), '%Y-%m-%d %H:%M:%S') END AS order_approved_ts,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
FROM order_headers
