SELECT season, count(DISTINCT order_id) AS num_orders,
       sum(item_value) AS total_revenue, avg(item_value) AS avg_order_value
FROM admitted_items
JOIN dim_calendar ON full_date = purchase_date
GROUP BY ALL
