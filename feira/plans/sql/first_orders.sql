-- Each order's first row, with its times typed.
SELECT line_no, order_id, customer_id, order_status,
       try_strptime(
           regexp_extract(COLUMNS('_(timestamp|at|date)$'), '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'),
           '%Y-%m-%d %H:%M:%S'
       )
FROM raw_orders
QUALIFY line_no = min(line_no) OVER (PARTITION BY order_id)
