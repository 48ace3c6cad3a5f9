SELECT order_id, customer_id, customer_unique_id, customer_city, customer_state, order_status,
       order_purchase_timestamp, order_delivered_customer_date, order_estimated_delivery_date
FROM first_orders
JOIN first_customers USING (customer_id)
