SELECT year(purchase_date)::INT AS year, quarter(purchase_date)::INT AS quarter,
       'Q' || quarter(purchase_date) AS quarter_name, count(*) AS total_orders,
       avg(delivery_time_days) AS avg_actual_delivery_days,
       avg(estimated_delivery_time_days) AS avg_estimated_delivery_days,
       avg(if(delivery_delay_days > 0, delivery_delay_days, 0)) AS avg_delay_days,
       count(*) FILTER (is_delayed) AS delayed_orders,
       round((100 * delayed_orders / total_orders)::DECIMAL(18, 10), 2) AS delayed_percentage,
       count(*) FILTER (delivery_time_days <= 7) AS delivered_within_week,
       count(*) FILTER (delivery_time_days > 30) AS delivered_after_month
FROM admitted_orders
WHERE order_status = 'delivered'
GROUP BY 1, 2, 3
