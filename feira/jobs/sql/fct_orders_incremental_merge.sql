-- A full rebuild from the updated orders, under the keys that the merge must keep or deal.
SELECT order_id,
       coalesce(
           first_key,
           (SELECT count(*) FROM fct_orders)
               + row_number() OVER (PARTITION BY first_key ORDER BY order_id)
       ) AS order_key,
       customer_key, order_purchase_timestamp::DATE AS purchase_date, order_status,
       coalesce(items, 0) AS items_count, coalesce(prices + freight, 0) AS order_total_value,
       coalesce(paid, 0) AS total_payment, coalesce(round(mean_score, 2), 0) AS review_score,
       floor(epoch(order_delivered_customer_date - order_purchase_timestamp) / 86400)::INT
           AS delivery_time_days,
       (order_delivered_customer_date > order_estimated_delivery_date) IS TRUE AS is_delayed,
       if(is_delayed, day(order_delivered_customer_date - order_estimated_delivery_date), 0)::INT
           AS delay_days
FROM latest_order_states
JOIN dim_customers USING (customer_id)
LEFT JOIN order_totals USING (order_id)
LEFT JOIN (SELECT order_id, order_key AS first_key FROM fct_orders) USING (order_id)
WHERE order_purchase_timestamp IS NOT NULL
