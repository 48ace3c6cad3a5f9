SELECT count(*) AS total_orders, count(DISTINCT customer_id) AS unique_customers,
       sum(order_value) AS total_revenue, avg(order_value) AS avg_order_value,
       avg(delivery_time_days) AS avg_delivery_days, avg(score) AS avg_review_score,
       count(*) FILTER (is_delayed) AS delayed_orders,
       round(avg(100 * is_delayed::INT)::DECIMAL(18, 10), 2) AS delayed_percentage
FROM sold_orders
