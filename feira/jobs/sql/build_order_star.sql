SELECT order_id, customer_id, customer_region, purchase_date, product_id,
       product_category_name_english AS category, seller_id, order_value AS order_total_value
FROM admitted_orders
LEFT JOIN dim_products ON product_id = first_product
LEFT JOIN dim_sellers ON seller_id = first_seller
