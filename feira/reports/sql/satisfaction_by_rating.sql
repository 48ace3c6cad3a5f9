SELECT rating, count(DISTINCT order_id) AS num_orders,
       round(avg(item_value)::DECIMAL(28, 8), 2) AS avg_order_value,
       round(avg(delivery_time_days)::DECIMAL(28, 10), 2) AS avg_delivery_days,
       count(*) FILTER (is_delayed) AS delayed_orders,
       round(avg(100 * is_delayed::INT)::DECIMAL(18, 10), 2) AS pct_delayed
FROM admitted_items
WHERE rating IS NOT NULL
GROUP BY ALL
