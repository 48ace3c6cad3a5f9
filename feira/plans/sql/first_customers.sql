-- Each account's first row, as written.
SELECT * FROM raw_customers
QUALIFY line_no = min(line_no) OVER (PARTITION BY customer_id)
