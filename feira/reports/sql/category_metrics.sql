SELECT product_category_name_english, count(DISTINCT order_id) AS num_orders,
       count(*) AS num_items_sold, sum(item_value) AS total_revenue,
       avg(price) AS avg_price, avg(freight_value) AS avg_freight, avg(rating) AS avg_rating,
       avg(delivery_time_days) AS avg_delivery_days
FROM admitted_items
GROUP BY ALL
