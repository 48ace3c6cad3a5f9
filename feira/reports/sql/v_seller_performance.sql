SELECT seller_id, seller_state, seller_region, count(DISTINCT order_id) AS total_orders,
       sum(item_value) AS total_revenue, avg(rating) AS avg_rating,
       avg(delivery_time_days) AS avg_delivery_time, count(*) FILTER (is_delayed) AS delayed_orders
FROM admitted_items
GROUP BY ALL
