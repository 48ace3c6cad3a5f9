WITH described (table_name, line_no, own_key, excess, customer, "order", product, seller) AS (
    SELECT 'customers', line_no, customer_id,
           greatest(
               length(customer_id) - 50, length(customer_unique_id) - 50,
               length(customer_zip_code_prefix) - 10, length(customer_city) - 100,
               length(customer_state) - 2
           ),
           NULL, NULL, NULL, NULL
    FROM raw_customers
    UNION ALL
    SELECT 'products', line_no, product_id,
           greatest(length(product_id) - 50, length(product_category_name) - 100),
           NULL, NULL, NULL, NULL
    FROM raw_products
    UNION ALL
    SELECT 'sellers', line_no, seller_id,
           greatest(
               length(seller_id) - 50, length(seller_zip_code_prefix) - 10,
               length(seller_city) - 100, length(seller_state) - 2
           ),
           NULL, NULL, NULL, NULL
    FROM raw_sellers
    UNION ALL
    SELECT 'orders', line_no, order_id,
           greatest(length(order_id) - 50, length(customer_id) - 50, length(order_status) - 20),
           customer_id, NULL, NULL, NULL
    FROM raw_orders
    UNION ALL
    SELECT 'order_items', line_no, order_item_id || ' ' || order_id,
           greatest(length(order_id), length(product_id), length(seller_id)) - 50,
           NULL, order_id, product_id, seller_id
    FROM raw_order_items
    UNION ALL
    SELECT 'order_payments', line_no, payment_sequential || ' ' || order_id,
           greatest(length(order_id) - 50, length(payment_type) - 20),
           NULL, order_id, NULL, NULL
    FROM raw_order_payments
    UNION ALL
    SELECT 'order_reviews', line_no, review_id, greatest(length(review_id), length(order_id)) - 50,
           NULL, order_id, NULL, NULL
    FROM raw_order_reviews
),
judged AS (
    SELECT table_name, line_no,
           own_key IS NULL AS null_key,
           own_key IS NOT NULL AND line_no > min(line_no) OVER (PARTITION BY table_name, own_key)
               AS repeated_key,
           customer IS NOT NULL
               AND NOT EXISTS (FROM raw_customers WHERE customer_id = customer) AS unknown_customer,
           "order" IS NOT NULL
               AND NOT EXISTS (FROM raw_orders WHERE order_id = "order") AS unknown_order,
           product IS NOT NULL
               AND NOT EXISTS (FROM raw_products WHERE product_id = product) AS unknown_product,
           seller IS NOT NULL
               AND NOT EXISTS (FROM raw_sellers WHERE seller_id = seller) AS unknown_seller,
           excess > 0 AS too_long
    FROM described
)
SELECT table_name, line_no, rule
FROM (UNPIVOT judged ON COLUMNS(* EXCLUDE (table_name, line_no)) INTO NAME rule VALUE broken)
WHERE broken
