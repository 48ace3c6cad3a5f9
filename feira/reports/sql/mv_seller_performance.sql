SELECT seller_id, seller_city, seller_state, seller_region, count(*) AS total_orders,
       sum(order_value) AS total_revenue, avg(order_value) AS avg_order_value,
       avg(delivery_time_days) AS avg_delivery_days, avg(score) AS avg_review_score,
       count(*) FILTER (is_delayed) AS delayed_orders,
       round((100 * delayed_orders / total_orders)::DECIMAL(18, 10), 2) AS delayed_percentage
FROM sold_orders
JOIN dim_sellers ON seller_id = first_seller
GROUP BY 1, 2, 3, 4
