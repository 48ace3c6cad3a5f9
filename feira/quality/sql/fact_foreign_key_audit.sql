WITH candidates AS (SELECT * FROM clean_orders LEFT JOIN order_totals USING (order_id))
SELECT check_name, checked_rows, checked_rows - filled AS null_keys, filled - found AS unknown_keys,
       checked_rows - found AS orphans, filled = found AS passed
FROM (
    SELECT 'Customer FK', count(*), count(customer_id), count(customer_key)
    FROM candidates LEFT JOIN dim_customers USING (customer_id)
    UNION ALL
    SELECT 'Product FK', count(*), count(first_product), count(product_key)
    FROM candidates LEFT JOIN dim_products ON product_id = first_product
    UNION ALL
    SELECT 'Seller FK', count(*), count(first_seller), count(seller_key)
    FROM candidates LEFT JOIN dim_sellers ON seller_id = first_seller
    UNION ALL
    SELECT 'Date FK', count(*), count(order_purchase_timestamp), count(date_key)
    FROM candidates LEFT JOIN dim_date ON full_date = order_purchase_timestamp::DATE
) AS checks (check_name, checked_rows, filled, found)
