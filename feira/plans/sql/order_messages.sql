-- The order feed, cleaned.
SELECT order_id, customer_id, lower(order_status) AS order_status,
       try_strptime(
           regexp_extract(
               COLUMNS('^order_.*_(timestamp|at|date)$'), '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'
           ),
           '%Y-%m-%d %H:%M:%S'
       ),
       update_id, changed_at, received_at
FROM (SELECT DISTINCT * FROM order_updates)
