SELECT if(is_delayed, 'Con Retraso', 'Sin Retraso') AS delivery_status,
       count(DISTINCT order_id) AS num_orders,
       round(avg(rating)::DECIMAL(18, 10), 2) AS avg_rating,
       round(avg(delivery_delay_days)::DECIMAL(28, 10), 2) AS avg_delay_days
FROM admitted_items
WHERE rating IS NOT NULL AND order_delivered_customer_date IS NOT NULL
GROUP BY ALL
