SELECT item_line AS order_fact_key, order_id, order_item_id, customer_key, product_key, seller_key,
       strftime(order_purchase_timestamp, '%Y%m%d')::INT AS purchase_date_key,
       strftime(order_approved_at, '%Y%m%d')::INT AS approval_date_key,
       strftime(order_delivered_carrier_date, '%Y%m%d')::INT AS carrier_date_key,
       strftime(order_delivered_customer_date, '%Y%m%d')::INT AS delivery_date_key,
       price, freight_value, payment_value, total_order_value,
       delivery_time_days, estimated_delivery_time_days, delivery_delay_days,
       rating AS review_score, is_delayed, (order_status = 'canceled') IS TRUE AS is_cancelled
FROM admitted_items
JOIN item_payment_allocation USING (order_id, order_item_id)
