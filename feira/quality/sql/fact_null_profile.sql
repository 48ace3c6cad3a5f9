SELECT 'fct_orders' AS table_name, count(*) AS total_registros,
       count(*) - count(customer_key) AS customer_key_null,
       count(*) - count(product_key) AS product_key_null,
       count(*) - count(seller_key) AS seller_key_null,
       count(*) - count(total_items_price) AS price_null,
       count(*) - count(review_score) AS review_score_null
FROM fct_orders
UNION ALL
SELECT 'fct_order_items', count(*), count(*) - count(customer_key), count(*) - count(product_key),
       count(*) - count(seller_key), count(*) - count(price), count(*) - count(review_score)
FROM fct_order_items
