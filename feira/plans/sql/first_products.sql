-- Each product's first row, as written.
SELECT * FROM raw_products
QUALIFY line_no = min(line_no) OVER (PARTITION BY product_id)
