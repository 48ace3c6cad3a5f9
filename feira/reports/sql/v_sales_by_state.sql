SELECT customer_state, customer_region, count(DISTINCT order_id) AS total_orders,
       sum(item_value) AS total_revenue, avg(item_value) AS avg_order_value,
       avg(delivery_time_days) AS avg_delivery_time
FROM admitted_items
GROUP BY ALL
