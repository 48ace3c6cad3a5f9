SELECT table_name, natural_key, count(*) AS duplicados, count(DISTINCT written) > 1 AS conflicting
FROM (
    SELECT 'customers', customer_id, [UNPACK(COLUMNS(* EXCLUDE line_no)::TEXT)] FROM raw_customers
    UNION ALL
    SELECT 'products', product_id, [UNPACK(COLUMNS(* EXCLUDE line_no)::TEXT)] FROM raw_products
    UNION ALL
    SELECT 'sellers', seller_id, [UNPACK(COLUMNS(* EXCLUDE line_no)::TEXT)] FROM raw_sellers
    UNION ALL
    SELECT 'orders', order_id, [UNPACK(COLUMNS(* EXCLUDE line_no)::TEXT)] FROM raw_orders
    UNION ALL
    SELECT 'order_reviews', review_id, [UNPACK(COLUMNS(* EXCLUDE line_no)::TEXT)]
    FROM raw_order_reviews
) AS keyed (table_name, natural_key, written)
WHERE natural_key IS NOT NULL
GROUP BY ALL
HAVING duplicados > 1
