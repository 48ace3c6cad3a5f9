SELECT year, month, month_name, product_category_name_english,
       count(DISTINCT order_id) AS num_orders,
       sum(price) AS total_revenue, avg(price) AS avg_price, avg(rating) AS avg_rating
FROM admitted_items
JOIN dim_calendar ON full_date = purchase_date
GROUP BY ALL
