SELECT seller_id, seller_state, seller_region,
       count(DISTINCT order_id) AS num_orders, count(DISTINCT product_id) AS num_products,
       sum(item_value) AS total_revenue, avg(item_value) AS avg_order_value,
       avg(rating) AS avg_rating, avg(delivery_time_days) AS avg_delivery_days,
       count(*) FILTER (is_delayed) AS delayed_orders,
       round(avg(100 * is_delayed::INT)::DECIMAL(18, 10), 2) AS pct_delayed
FROM admitted_items
GROUP BY ALL
HAVING num_orders >= 10
ORDER BY total_revenue DESC, seller_id
LIMIT 50
