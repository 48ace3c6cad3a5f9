SELECT customer_region, customer_state, count(DISTINCT order_id) AS num_orders,
       round(avg(delivery_time_days)::DECIMAL(28, 10), 2) AS avg_delivery_days,
       round(avg(estimated_delivery_time_days)::DECIMAL(28, 10), 2) AS avg_estimated_days,
       round(avg(delivery_delay_days)::DECIMAL(28, 10), 2) AS avg_delay_days,
       count(*) FILTER (is_delayed) AS delayed_orders,
       round(avg(100 * is_delayed::INT)::DECIMAL(18, 10), 2) AS pct_delayed
FROM admitted_items
WHERE order_delivered_customer_date IS NOT NULL
GROUP BY ALL
