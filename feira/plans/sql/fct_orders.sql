SELECT row_number() OVER (ORDER BY line_no) AS order_key,
       order_id, customer_key, product_key, seller_key, date_key AS purchase_date_key, order_status,
       coalesce(items, 0) AS items_count,
       coalesce(prices, 0) AS total_items_price,
       coalesce(freight, 0) AS total_freight,
       coalesce(paid, 0) AS total_payment,
       order_value AS order_total_value,
       coalesce(instalments, 1) AS max_installments,
       payment_type, score AS review_score,
       delivery_time_days, estimated_delivery_time_days, is_delayed,
       if(delivery_delay_days > 0, delivery_delay_days, 0) AS delay_days
FROM admitted_orders
JOIN dim_date ON full_date = purchase_date
LEFT JOIN dim_products ON product_id = first_product
LEFT JOIN dim_sellers ON seller_id = first_seller
