-- The rows and the money in the nine source tables, as staging reports them.
SELECT 'customers' AS table_name, count(DISTINCT [nullif(customer_id, '')]) AS row_count,
       NULL AS amount
FROM raw_customers
UNION ALL SELECT 'products', count(*), NULL FROM raw_products
UNION ALL SELECT 'sellers', count(*), NULL FROM raw_sellers
UNION ALL SELECT 'orders', count(*), NULL FROM raw_orders
UNION ALL SELECT 'order_items', count(*), coalesce(sum(price), 0) FROM raw_order_items
UNION ALL SELECT 'order_payments', count(*), coalesce(sum(payment_value), 0) FROM raw_order_payments
UNION ALL SELECT 'order_reviews', count(DISTINCT review_id), NULL FROM raw_order_reviews
UNION ALL SELECT 'geolocation', count(*), NULL FROM raw_geolocation
UNION ALL SELECT 'category_translation', count(*), NULL FROM raw_category_translation
