SELECT * REPLACE (lower(order_status) AS order_status) FROM first_orders
