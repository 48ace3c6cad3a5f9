SELECT * REPLACE (
    try_strptime(
        regexp_extract(shipping_limit_date, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'), '%Y-%m-%d %H:%M:%S'
    ) AS shipping_limit_date
)
FROM raw_order_items
WHERE price >= 0 AND freight_value >= 0
