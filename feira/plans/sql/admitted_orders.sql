-- The orders that have a purchase time and a customer, with that customer and their totals.
SELECT *,
       order_purchase_timestamp::DATE AS purchase_date,
       floor(epoch(order_delivered_customer_date - order_purchase_timestamp) / 86400)::INT
           AS delivery_time_days,
       floor(epoch(order_estimated_delivery_date - order_purchase_timestamp) / 86400)::INT
           AS estimated_delivery_time_days,
       floor(epoch(order_delivered_customer_date - order_estimated_delivery_date) / 86400)::INT
           AS delivery_delay_days,
       (order_delivered_customer_date > order_estimated_delivery_date) IS TRUE AS is_delayed,
       coalesce(prices + freight, 0) AS order_value,
       coalesce(round(mean_score, 2), 0) AS score
FROM clean_orders
JOIN dim_customers USING (customer_id)
LEFT JOIN order_totals USING (order_id)
WHERE order_purchase_timestamp IS NOT NULL
