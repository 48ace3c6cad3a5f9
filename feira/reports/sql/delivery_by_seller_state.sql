SELECT seller_state, seller_region, count(DISTINCT order_id) AS num_orders,
       round(avg(delivery_time_days)::DECIMAL(28, 10), 2) AS avg_delivery_days,
       count(*) FILTER (is_delayed) AS delayed_orders,
       round(avg(100 * is_delayed::INT)::DECIMAL(18, 10), 2) AS pct_delayed,
       round(avg(rating)::DECIMAL(18, 10), 2) AS avg_rating
FROM admitted_items
WHERE order_delivered_customer_date IS NOT NULL
GROUP BY ALL
