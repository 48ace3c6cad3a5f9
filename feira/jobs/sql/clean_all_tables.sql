SELECT table_name, rows_in, rows_in - kept AS duplicates_removed,
       kept - rows_out AS invalid_removed, rows_out
FROM (
    SELECT 'customers', count(*), count(DISTINCT [customer_id]),
           (SELECT count(*) FROM clean_customers)
    FROM raw_customers
    UNION ALL
    SELECT 'products', count(*), count(DISTINCT product_id), (SELECT count(*) FROM clean_products)
    FROM raw_products
    UNION ALL
    SELECT 'sellers', count(*), count(DISTINCT seller_id), (SELECT count(*) FROM clean_sellers)
    FROM raw_sellers
    UNION ALL
    SELECT 'orders', count(*), count(DISTINCT order_id), (SELECT count(*) FROM clean_orders)
    FROM raw_orders
    UNION ALL
    SELECT 'order_items', count(*), count(*), (SELECT count(*) FROM clean_order_items)
    FROM raw_order_items
    UNION ALL
    SELECT 'order_payments', count(*), count(*), (SELECT count(*) FROM clean_order_payments)
    FROM raw_order_payments
    UNION ALL
    SELECT 'order_reviews', count(*), count(DISTINCT review_id),
           (SELECT count(*) FROM clean_order_reviews)
    FROM raw_order_reviews
) AS counts (table_name, rows_in, kept, rows_out)
